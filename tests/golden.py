"""Small hand-made exports that pin boundaries, nulls, ties and repeated keys.

All rows are made up for the tests. Times are on 2023-03-01 unless stated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardaudit import schemas


def t(hms: str, day: int = 1) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2023, 3, day, h, m, s)


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def blocks(spark: SparkSession) -> DataFrame:
    def b(op, phone, status, fh=None, closed=None, comment=None, operator="A"):
        return {
            "op_id": op, "main_phone": phone, "operator": operator, "fraud_status": status,
            "blocked_at": t("10:00:00"), "first_handled_at": fh and t(fh),
            "closed_at": closed and t(closed), "comment": comment,
        }

    return frame(spark, schemas.BLOCK_OPS, [
        b("1", "+79000000001", "L", "10:30:00"),            # SLA and grace both exactly met
        b("2", "+79000000002", "L", "10:30:01"),            # one second late on both
        b("3", "+79000000003", "L", "10:05:00"),            # another operator called
        b("4", "+79000000004", "L"),                        # never handled
        b("5", "+79000000005", "N", "10:05:00", comment="Перезвонить в 14:30"),  # any operator
        b("6", "+79000000006", "N", "10:05:00", comment="Перезвонить в 14:30"),  # 11 min off
        b("7", "+79000000007", "N", "10:05:00", comment="Перезвонить в 00:03"),  # no wrap
        b("8", "+79000000008", "N", "10:05:00", comment="Перезвонить позже"),    # unreadable
        b("9", "+79000000009", "L", "10:05:00"),            # its only call is routed (48…)
        b("1", "+79000000010", "L", "10:05:00"),            # cleared by the first row's id
        b("11", "+79000000011", "N", "10:05:00", "14:00:00", "Перезвонить в 14:30"),  # late
        b("12", None, "L", "10:05:00", operator=None),      # null phone and operator match
    ])


def calls(spark: SparkSession) -> DataFrame:
    def c(row, phone, operator, start, failed=0, cancelled=0, file="calls_w1.xlsx"):
        return {
            "source_file": file, "row_no": row, "phone": phone, "operator": operator,
            "started_at": start and t(start), "failed": failed, "cancelled": cancelled,
        }

    return frame(spark, schemas.CALL_LOG, [
        c(1, "89000000001", "101 A", "11:00:00", 1, 1),
        c(2, "89000000002", "101 A", "11:00:02", 1, 0),
        c(3, "89000000003", "102 B", "10:01:00", 0, 1),
        c(4, "89000000004", "101 A", "10:01:00"),
        c(5, "89000000005", "102 B", "14:40:59"),
        c(6, "89000000006", "101 A", "14:41:00"),
        c(7, "89000000007", "101 A", "23:58:00"),
        c(8, "489000000009", "101 A", "10:01:00", 1, 1),
        c(9, "89000000011", "101 A", "14:30:00"),
        c(10, None, None, "10:10:00"),
        c(11, "Итого", None, None, 1, 1),
        # A second file whose totals line must go on its own.
        c(1, "89000000002", "101 A", "11:30:00", file="calls_w2.xlsx"),
        c(2, "Итого", None, None, 1, 1, file="calls_w2.xlsx"),
    ])


def sms_log(spark: SparkSession) -> DataFrame:
    def m(row, phone, text):
        return {"source_file": "sms_1.csv", "row_no": row, "created": "05.03.2023 10:01",
                "phone": phone, "text": text, "delivery": "Доставлено"}

    return frame(spark, schemas.SMS_LOG, [
        m(1, "79000000001", "Карта *1111, операция 05.03.2023 10:00:00"),
        m(2, "79000000003", "Карта *3333, операция 06.03 11:00:00"),
        m(3, "79000000009", "Позвоните в банк"),
        m(4, None, "Операция 31.02.2023 10:00:00"),
        m(5, "79000000012", "Карта *1212, операция 07.03.2023 12:00:00 заблокирована"),
    ])


def crm_events(spark: SparkSession) -> DataFrame:
    def r(phone, state, flag, result, pan, utrnno=None, auth="01.03.2023 09:00:00"):
        return {"event_type": "Блокировка карты", "has_note": "Нет", "event_time": auth,
                "auth_time": auth, "event_user": "u1", "card_state": state, "fraud_flag": flag,
                "result": result, "masked_pan": pan, "phone": phone, "utrnno": utrnno}

    blocked, no = "Заблокирована", "НЕТ"
    return frame(spark, schemas.CRM_EVENTS, [
        r("+79000000001", blocked, no, "Недозвон", "400000XXX1111", 10000000001),
        r("89000000001", blocked, no, "Недозвон", "XXX1112", auth="2023-03-01 09:00:00"),
        r("+79000000002", blocked, no, None, None),          # a null result is still due
        r("+79000000003", blocked, "ДА", "Недозвон", "XXX3333"),  # fraud: not due
        r("+79000000004", blocked, no, "Нет телефона", "XXX4444"),  # exempt
        r(None, blocked, no, "Недозвон", "XXX5555"),          # null phones match
        r("+79000000012", blocked, no, "Недозвон", "XXX1212"),
    ])


def status_log(spark: SparkSession) -> DataFrame:
    def s(row, pan, hms, status, comment=None, day=1):
        return {"source_file": "status_1.csv", "row_no": row, "service": "CARDS", "pan": pan,
                "changed_at": f"{day:02d}.03.2023 {hms}", "new_status": status,
                "comment": comment}

    warm, valid, pickup, auto = ("2 (WARM CARD)", "0 (VALID CARD)",
                                 "10 (PICK UP, SPECIAL CONDITION)", "50 (AUTO LOCKED CARD)")
    return frame(spark, schemas.CARD_STATUS_LOG, [
        s(1, "A", "10:00:00", warm, "id 10000000001"),
        s(2, "A", "10:30:00", auto),
        s(3, "A", "11:00:00", valid),
        s(4, "B", "10:00:00", warm, "id 10000000002"),
        s(5, "C", "10:00:00", warm, "id 10000000003"),
        s(6, "C", "11:00:00", valid),
        s(7, "C", "12:00:00", pickup),
        s(8, "D", "10:00:00", warm, "id 10000000004"),
        s(9, "D", "10:00:00", warm, "id 10000000005"),
        s(10, "E", "10:00:00", warm, "ab123456789"),
        s(11, None, "10:00:00", warm, "id 10000000006"),
        s(12, "F", "10:00:00", warm, "id 10000000007"),
        s(13, "F", "11:00:00", pickup),
        s(14, "G", "10:00:00", warm, "UTRNNO 0000000008 "),  # trailing space, leading zeros
    ])


def status_crm(spark: SparkSession) -> DataFrame:
    def r(utrnno, state, flag):
        return {"event_type": "x", "has_note": "Нет", "event_time": "01.03.2023 09:00:00",
                "auth_time": "01.03.2023 09:00:00", "event_user": "u1", "card_state": state,
                "fraud_flag": flag, "utrnno": utrnno}

    return frame(spark, schemas.CRM_EVENTS, [
        r(10000000001, "Активна", "НЕТ"),
        r(10000000002, "Заблокирована", None),
        r(10000000003, "Заблокирована", "ДА"),
        r(10000000005, "Заблокирована", "НЕТ"),
        r(10000000007, "Заблокирована", "НЕТ"),
        r(None, "Активна", "НЕТ"),
        r(8, "Заблокирована", "НЕТ"),
    ])
