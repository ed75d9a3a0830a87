"""Declared schemas of the five landed exports, with English column names."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BLOCK_OPS = _struct(
    ("op_id", _S),
    ("main_phone", _S),
    ("extra_phones", _S),
    ("operator", _S),
    ("fraud_status", _S),
    ("blocked_at", _TS),
    ("first_handled_at", _TS),
    ("closed_at", _TS),
    ("comment", _S),
    ("card_mask", _S),
    ("amount", T.DoubleType()),
    ("merchant", _S),
    ("channel", _S),
)

CALL_LOG = _struct(
    ("source_file", _S),
    ("row_no", T.LongType()),
    ("phone", _S),
    ("operator", _S),
    ("started_at", _TS),
    ("dialing", _S),
    ("failed", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("talk_seconds", T.IntegerType()),
    ("direction", _S),
)

SMS_LOG = _struct(
    ("source_file", _S),
    ("row_no", T.LongType()),
    ("created", _S),
    ("phone", _S),
    ("text", _S),
    ("delivery", _S),
)

CRM_EVENTS = _struct(
    ("event_type", _S),
    ("has_note", _S),
    ("event_time", _S),
    ("interaction_time", _S),
    ("auth_time", _S),
    ("event_user", _S),
    ("interaction_user", _S),
    ("card_state", _S),
    ("fraud_flag", _S),
    ("result", _S),
    ("masked_pan", _S),
    ("phone", _S),
    ("utrnno", T.LongType()),
)

CARD_STATUS_LOG = _struct(
    ("source_file", _S),
    ("row_no", T.LongType()),
    ("service", _S),
    ("pan", _S),
    ("changed_at", _S),
    ("old_status", _S),
    ("new_status", _S),
    ("comment", _S),
)

TABLES: dict[str, T.StructType] = {
    "block_ops": BLOCK_OPS,
    "call_log": CALL_LOG,
    "sms_log": SMS_LOG,
    "crm_events": CRM_EVENTS,
    "card_status_log": CARD_STATUS_LOG,
}


# Header of the SMS gateway's ';'-separated export files, and our names for its columns.
SMS_EXPORT_HEADER = ("Дата создания", "Телефон", "Текст", "Статус")
SMS_EXPORT_NAMES = ("created", "phone", "text", "delivery")
SMS_EXPORT = _struct(*[(h, _S) for h in SMS_EXPORT_HEADER])

# The same for the card system's status exports.
STATUS_EXPORT_HEADER = (
    "Сервис", "PAN", "Дата изменения", "Старое значение статуса", "Новое значение статуса", "Комментарий",
)
STATUS_EXPORT_NAMES = ("service", "pan", "changed_at", "old_status", "new_status", "comment")
STATUS_EXPORT = _struct(*[(h, _S) for h in STATUS_EXPORT_HEADER])


# Workbook layouts of the three Excel exports: the header row (0-based), and for each of our
# columns the header text the export shows at the picked position.
BLOCK_WORKBOOK_HEADER_ROW = 0
BLOCK_WORKBOOK_COLUMNS = (
    ("op_id", "НОМЕР ОПЕРАЦИИ"),
    ("main_phone", "ОСНОВНОЙ НОМЕР"),
    ("extra_phones", "ДОПОЛНИТЕЛЬНЫЕ НОМЕРА"),
    ("operator", "ФИО СОТРУДНИКА, совершившего первичную обработку"),
    ("fraud_status", "ИСХОДНЫЙ ФРОД-СТАТУС"),
    ("blocked_at", "ВРЕМЯ БЛОКИРОВКИ"),
    ("first_handled_at", "ВРЕМЯ ПЕРВИЧНОЙ ОБРАБОТКИ"),
    ("closed_at", "ВРЕМЯ ЗАВЕРШЕНИЯ ОБРАБОТКИ"),
    ("comment", "Первичный комментарий"),
    ("card_mask", "НОМЕР КАРТЫ"),
    ("amount", "СУММА"),
    ("merchant", "ТОРГОВАЯ ТОЧКА"),
    ("channel", "КАНАЛ"),
)

# The call report has two title rows; its first column has a blank header.
CALL_WORKBOOK_HEADER_ROW = 2
CALL_WORKBOOK_COLUMNS = (
    ("phone", 0, "Unnamed: 0"),
    ("operator", 1, "Оператор"),
    ("started_at", 2, "Начало звонка"),
    ("dialing", 6, "Набор номера"),
    ("talk_seconds", 10, "Время разговора"),
    ("direction", 12, "Направление"),
    ("failed", 16, "Неудачная попытка"),
    ("cancelled", 22, "Отменен"),
)
CALL_WORKBOOK_WIDTH = 23

# The CRM export has one title row; three date columns and two user columns share a header.
CRM_WORKBOOK_HEADER_ROW = 1
CRM_WORKBOOK_COLUMNS = (
    ("event_type", "Тип события"),
    ("has_note", "Наличие примечания"),
    ("event_time", "Дата/время"),
    ("interaction_time", "Дата/время.1"),
    ("auth_time", "Дата/время.2"),
    ("event_user", "Пользователь"),
    ("interaction_user", "Пользователь.1"),
    ("card_state", "Состояние карты после обработки"),
    ("fraud_flag", "Признак мошенничества"),
    ("result", "Типовой результат"),
    ("masked_pan", "MaskPAN"),
    ("phone", "Телефон"),
    ("utrnno", "UTRNNO"),
)
