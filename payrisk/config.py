"""Column roles, period boundaries and model constants.

All values are parameters of the operators; the defaults describe the bank's
log: local time is UTC+03:00, warm-up ends on 2021-02-01, training on
2021-03-01 and validation on 2021-03-16 (all local midnight).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

LOCAL_OFFSET = dt.timezone(dt.timedelta(hours=3))
LOCAL_OFFSET_SECONDS = 3 * 3600

# Period boundaries, as instants (local midnight in +03:00).
WARMUP_END = dt.datetime(2021, 2, 1, tzinfo=LOCAL_OFFSET)
TRAIN_END = dt.datetime(2021, 3, 1, tzinfo=LOCAL_OFFSET)
VAL_END = dt.datetime(2021, 3, 16, tzinfo=LOCAL_OFFSET)

# Model and threshold constants.
MIN_RECALL = 0.7
FILL_VALUE = 0.0
MAX_ITER = 1000
PENALTY_C = 1.0
HISTOGRAM_BINS = 50
TOP_K = 10

# Split labels.
WARMUP, TRAIN, VAL, TEST, UNKNOWN = "warmup", "train", "val", "test", "unknown"
MODEL_SPLITS = (TRAIN, VAL, TEST)

# Rows that a single window partition may hold before a key is split into
# chunks (see payrisk.operators.running).
MAX_GROUP_ROWS = 2_000_000


@dataclass(frozen=True)
class Periods:
    """Half-open split boundaries: warmup < warmup_end <= train < train_end <= val < val_end <= test."""

    warmup_end: dt.datetime = WARMUP_END
    train_end: dt.datetime = TRAIN_END
    val_end: dt.datetime = VAL_END


@dataclass(frozen=True)
class TransferRoles:
    """Column names of a labelled sender-to-recipient log."""

    id: str = "TransferID"
    time: str = "EventTime"
    sender: str = "UserID"
    recipient: str = "RecipientID"
    amount: str = "Amount"
    currency: str = "Currency"
    label: str = "IsFraud"
    # Columns that order rows of one time, sender and recipient.
    ties: tuple[str, ...] = ("TransferID",)


# The 30 model inputs, in the order the model expects them.
FEATURE_COLUMNS = [
    "Amount",
    "event_hour",
    "event_dayofweek",
    "event_day",
    "is_weekend",
    "amount_log1p",
    "sender_prev_count",
    "sender_prev_amount_sum",
    "sender_prev_amount_mean",
    "recipient_prev_count",
    "recipient_prev_amount_sum",
    "recipient_prev_amount_mean",
    "sender_hours_since_prev",
    "recipient_hours_since_prev",
    "sender_prev_unique_recipients",
    "recipient_prev_unique_senders",
    "sender_trans_trans_count",
    "sender_trans_trans_amount_mean",
    "sender_trans_trans_amount_sum",
    "sender_trans_trans_unique_merchants",
    "sender_trans_trans_unique_merchant_types",
    "sender_trans_trans_success_rate",
    "recipient_trans_trans_count",
    "recipient_trans_trans_amount_mean",
    "recipient_trans_trans_amount_sum",
    "recipient_trans_trans_unique_merchants",
    "recipient_trans_trans_unique_merchant_types",
    "recipient_trans_trans_success_rate",
    "amount_to_sender_mean_ratio",
    "amount_to_recipient_mean_ratio",
]

# Columns that are never model features.
NON_FEATURE_COLUMNS = {"EventTime", "UserID", "RecipientID", "Currency", "IsFraud", "split", "TransferID", "LoadedAt"}

# Merchant categories of the ledger, in the order of the columns made from them.
MERCHANT_TYPES = (
    "Supermarkets",
    "Household Goods",
    "Courses & Schools",
    "Cinema & Events",
    "Banks & Exchange",
    "Public Transport",
    "Restaurants",
    "Pharmacy",
    "Clothing",
    "Electronics",
    "Fuel",
    "Mobile & Internet",
    "Utilities",
    "Hotels & Travel",
    "Clinics",
    "Beauty Salons",
    "Sports",
    "Books",
    "Hardware Stores",
    "Pet Shops",
    "Gifts & Flowers",
    "Cash Withdrawal",
    "Government Services",
    "Insurance",
    "Caf\u00e9 & Bakery",
)

THRESHOLD_METHODS = ("max_precision_at_recall", "distance_to_line", "distance_to_ideal")
