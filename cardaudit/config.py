"""Business literals and thresholds of the three controls.

The literals are the exact texts the source systems export (mostly Russian); they are kept
verbatim because every comparison is exact: case, trailing spaces and variants matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CallConfig:
    """Parameters of the call control (first calls, callbacks, SLA, cancelled calls)."""

    # Fraud status of blocks that require a first call.
    first_call_status: str = "L"
    # Extra minutes after first handling during which a first call still counts.
    grace_minutes: int = 30
    # First handling later than this many minutes after blocking breaches the SLA.
    sla_minutes: int = 30
    # Comment prefix that marks a promised callback ("call back").
    callback_prefix: str = "Перезвонить"
    # 1-based position and length of the promised "HH:MM" inside the comment.
    callback_time_pos: int = 15
    callback_time_len: int = 5
    # A callback counts when the call is this many clock minutes or fewer from the promise.
    callback_tolerance_minutes: int = 10
    # Raw dialled numbers with this prefix are routed calls and are ignored.
    routed_prefix: str = "48"
    # Length of the extension prefix in front of the operator's name in the call report.
    operator_prefix_len: int = 4
    # Phones are compared on their last characters, so "+7…" and "8…" forms agree.
    phone_key_len: int = 10


@dataclass(frozen=True)
class SmsConfig:
    """Parameters of the SMS control."""

    # CRM card state of a blocked card.
    blocked_state: str = "Заблокирована"
    # CRM fraud flag meaning "no fraud".
    no_fraud_flag: str = "НЕТ"
    # CRM results that exempt a row from the SMS requirement: "no phone", "no mobile phone".
    exempt_results: tuple[str, ...] = ("Нет телефона", "Нет мобильного телефона")
    # Reason labels: "no SMS" for a due row without a message, "not in CRM" for the reverse.
    reason_not_sent: str = "Нет SMS"
    reason_not_in_crm: str = "Нет в CRM"
    # Year given to message times written without one.
    default_year: int = 2023
    phone_key_len: int = 10


# Card statuses of the card system, as exported.
STATUS_VALID = "0 (VALID CARD)"
STATUS_WARM = "2 (WARM CARD)"
STATUS_PICKUP = "10 (PICK UP, SPECIAL CONDITION)"
STATUS_AUTO_LOCKED = "50 (AUTO LOCKED CARD)"

# CRM card states and fraud flags used by the status rules.
CRM_ACTIVE = "Активна"
CRM_BLOCKED = "Заблокирована"
CRM_FRAUD_NO = "НЕТ"
CRM_FRAUD_YES = "ДА"


@dataclass(frozen=True)
class StatusRule:
    """What a CRM record must show for a card in a given current status (None: any value)."""

    status: str
    card_state: str | None
    fraud_flag: str | None


def _default_rules() -> tuple[StatusRule, ...]:
    return (
        StatusRule(STATUS_VALID, CRM_ACTIVE, None),
        StatusRule(STATUS_WARM, CRM_BLOCKED, CRM_FRAUD_NO),
        StatusRule(STATUS_PICKUP, CRM_BLOCKED, CRM_FRAUD_YES),
    )


@dataclass(frozen=True)
class StatusConfig:
    """Parameters of the status control."""

    # Auto-locks are system actions and are removed before the history is reduced.
    auto_locked_status: str = STATUS_AUTO_LOCKED
    # Warm-card changes name their transaction id at the end of the comment.
    warm_status: str = STATUS_WARM
    trailing_id_len: int = 11
    # A transaction id is valid when it is 1 to this many digits after trimming.
    max_id_digits: int = 18
    rules: tuple[StatusRule, ...] = field(default_factory=_default_rules)

