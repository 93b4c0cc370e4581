"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the tables as views under their own names
(p2p_transfers, bank_transactions, transfer_scores) and is used by the test
suite to check the Spark jobs of the same name.  Amount totals are summed as
DECIMAL(18,2), which is exact for two-decimal amounts and therefore equal to
the jobs' whole-cent sums.
"""

from __future__ import annotations

_T = """(SELECT TransferID, EventTime, UserID, RecipientID,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount, Currency, IsFraud, LoadedAt
 FROM p2p_transfers)"""

_L = """(SELECT UserID, EventTime, CardID, MerchantID, MerchantType,
        CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount, Currency, Country, TransactionSuccessful
 FROM bank_transactions)"""

_SPLIT = """CASE WHEN EventTime IS NULL THEN 'unknown'
     WHEN EventTime < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' THEN 'warmup'
     WHEN EventTime < TIMESTAMPTZ '2021-03-01 00:00:00+03:00' THEN 'train'
     WHEN EventTime < TIMESTAMPTZ '2021-03-16 00:00:00+03:00' THEN 'val'
     ELSE 'test' END"""

_LOCAL_SECONDS = "(epoch_us(EventTime) // 1000000 + 10800)"

_SCORED = """(SELECT DISTINCT TransferID, ModelVersion, Score, IsFraud FROM transfer_scores
 WHERE Score IS NOT NULL AND NOT isnan(Score) AND IsFraud IS NOT NULL)"""

_CURVE = f"""(SELECT ModelVersion, threshold, pos, neg, tp, fp,
        SUM(pos) OVER (PARTITION BY ModelVersion) AS P, SUM(neg) OVER (PARTITION BY ModelVersion) AS N
 FROM (SELECT ModelVersion, Score AS threshold, pos, neg,
              SUM(pos) OVER (PARTITION BY ModelVersion ORDER BY Score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
              SUM(neg) OVER (PARTITION BY ModelVersion ORDER BY Score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
       FROM (SELECT ModelVersion, Score, SUM(CASE WHEN IsFraud = 1 THEN 1 ELSE 0 END) AS pos,
                    SUM(CASE WHEN IsFraud = 0 THEN 1 ELSE 0 END) AS neg
             FROM {_SCORED} s GROUP BY ModelVersion, Score) g) c)"""

_ORDER = "EventTime ASC NULLS LAST, UserID ASC NULLS LAST, RecipientID ASC NULLS LAST, TransferID"


def _history(key: str, other: str, prefix: str, unique: str) -> str:
    # pos: one position per row, shared by every window, so exact copies keep one order throughout
    past = f"(PARTITION BY {key} ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"""
SELECT TransferID,
  CASE WHEN {key} IS NULL THEN NULL ELSE CAST(n AS BIGINT) END AS {prefix}_prev_count,
  CASE WHEN {key} IS NULL OR Amount IS NULL THEN NULL ELSE CAST(COALESCE(s, 0) AS DOUBLE) END AS {prefix}_prev_amount_sum,
  CASE WHEN {key} IS NULL OR Amount IS NULL OR n = 0 THEN NULL ELSE CAST(COALESCE(s, 0) AS DOUBLE) / n END AS {prefix}_prev_amount_mean,
  CASE WHEN {key} IS NULL THEN NULL ELSE (epoch_us(EventTime) - epoch_us(prev_t)) / 3600000000.0 END AS {prefix}_hours_since_prev,
  CASE WHEN {key} IS NULL THEN NULL ELSE CAST(COALESCE(u, 0) AS BIGINT) END AS {prefix}_prev_unique_{unique}
FROM (
  SELECT *, COUNT(*) OVER {past} AS n,
         SUM(CAST(Amount AS DECIMAL(18,2))) OVER {past} AS s,
         LAG(EventTime) OVER (PARTITION BY {key} ORDER BY pos) AS prev_t,
         SUM(fc) OVER {past} AS u
  FROM (SELECT *, CASE WHEN UserID IS NOT NULL AND RecipientID IS NOT NULL AND
                        ROW_NUMBER() OVER (PARTITION BY UserID, RecipientID ORDER BY pos) = 1 THEN 1 ELSE 0 END AS fc
        FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER}) AS pos FROM {_T} t0) t) f) h"""


SENDER_HISTORY_FEATURES = _history("UserID", "RecipientID", "sender", "recipients")
RECIPIENT_HISTORY_FEATURES = _history("RecipientID", "UserID", "recipient", "senders")

FIRST_CONTACT_FLAG = f"""
SELECT TransferID, CAST(CASE WHEN UserID IS NOT NULL AND RecipientID IS NOT NULL AND
       ROW_NUMBER() OVER (PARTITION BY UserID, RecipientID ORDER BY {_ORDER}) = 1 THEN 1 ELSE 0 END AS INTEGER) AS first_contact
FROM {_T} t"""

ROW_FEATURES = f"""
SELECT TransferID, {_SPLIT} AS split,
  CAST(({_LOCAL_SECONDS} % 86400) // 3600 AS INTEGER) AS event_hour,
  CAST(({_LOCAL_SECONDS} // 86400 + 3) % 7 AS INTEGER) AS event_dayofweek,
  CAST(day(make_timestamp(epoch_us(EventTime) + 10800000000)) AS INTEGER) AS event_day,
  CAST(CASE WHEN ({_LOCAL_SECONDS} // 86400 + 3) % 7 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CASE WHEN Amount > -1 THEN ln(1 + Amount) END AS amount_log1p
FROM {_T} t"""

USER_PROFILE = f"""
SELECT UserID, CAST(COUNT(*) AS BIGINT) AS trans_count,
  CAST(SUM(CAST(Amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(Amount) AS trans_amount_mean,
  CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS trans_amount_sum,
  CAST(COUNT(DISTINCT MerchantID) AS BIGINT) AS trans_unique_merchants,
  CAST(COUNT(DISTINCT MerchantType) AS BIGINT) AS trans_unique_merchant_types,
  AVG(CAST(TransactionSuccessful AS INTEGER)) AS trans_success_rate
FROM {_L} l WHERE EventTime < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' GROUP BY UserID"""

CLASS_DISTRIBUTION = "SELECT IsFraud, CAST(COUNT(*) AS BIGINT) AS n FROM p2p_transfers GROUP BY IsFraud"

FRAUD_RATE_BY_HOUR = f"""
SELECT CAST(({_LOCAL_SECONDS} % 86400) // 3600 AS INTEGER) AS hour, AVG(IsFraud) AS fraud_rate
FROM p2p_transfers WHERE EventTime IS NOT NULL GROUP BY 1"""

FRAUD_RATE_BY_DAYOFWEEK = f"""
SELECT CAST(({_LOCAL_SECONDS} // 86400 + 3) % 7 AS INTEGER) AS dayofweek, AVG(IsFraud) AS fraud_rate
FROM p2p_transfers WHERE EventTime IS NOT NULL GROUP BY 1"""

SPLIT_SUMMARY = f"""
SELECT s.split, CAST(COUNT(t.split) AS BIGINT) AS rows, CAST(COALESCE(SUM(t.IsFraud), 0) AS BIGINT) AS fraud_count,
  CASE WHEN COUNT(t.split) > 0 THEN COALESCE(SUM(t.IsFraud), 0) / COUNT(t.split) END AS fraud_rate
FROM (VALUES ('train'), ('val'), ('test')) s(split)
LEFT JOIN (SELECT {_SPLIT} AS split, IsFraud FROM p2p_transfers) t ON t.split = s.split
GROUP BY s.split"""

SPLIT_AMOUNT_SUMMARY = f"""
SELECT {_SPLIT} AS split, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(IsFraud) AS BIGINT) AS fraud_count, AVG(IsFraud) AS fraud_rate,
  CAST(SUM(CAST(Amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(Amount) AS mean_amount,
  median(Amount) AS median_amount,
  CAST(SUM(CAST(CASE WHEN IsFraud = 1 THEN Amount END AS DECIMAL(18,2))) AS DOUBLE) / COUNT(CASE WHEN IsFraud = 1 THEN Amount END) AS fraud_mean_amount,
  CAST(SUM(CAST(CASE WHEN IsFraud = 0 THEN Amount END AS DECIMAL(18,2))) AS DOUBLE) / COUNT(CASE WHEN IsFraud = 0 THEN Amount END) AS nonfraud_mean_amount
FROM {_T} t GROUP BY 1"""

TOP_MERCHANT_TYPES = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, MerchantType) AS INTEGER) AS rank, MerchantType, n
FROM (SELECT MerchantType, CAST(COUNT(*) AS BIGINT) AS n FROM bank_transactions WHERE MerchantType IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10"""

USER_AMOUNT_EXTREMES = f"""
SELECT UserID, CAST(COUNT(Amount) AS BIGINT) AS n_amounts,
  CASE WHEN COUNT(Amount) >= 2 THEN stddev_samp(Amount) END AS amount_std, MIN(Amount) AS amount_min, MAX(Amount) AS amount_max
FROM {_L} l WHERE EventTime < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' GROUP BY UserID"""

USER_MERCHANT_TYPE_PROFILE = f"""
SELECT UserID, MerchantType, CAST(COUNT(*) AS BIGINT) AS n,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY UserID) AS share,
  CAST(SUM(CAST(Amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(Amount) AS amount_mean,
  CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS amount_sum
FROM {_L} l WHERE EventTime < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' AND MerchantType IS NOT NULL
GROUP BY UserID, MerchantType"""

COUNTERPARTY_COUNTS = f"""
WITH s AS (SELECT UserID AS party, COUNT(*) AS sent_n, SUM(CAST(Amount AS DECIMAL(18,2))) AS sent_amount,
                  COUNT(DISTINCT RecipientID) AS distinct_recipients FROM {_T} t WHERE UserID IS NOT NULL GROUP BY 1),
     r AS (SELECT RecipientID AS party, COUNT(*) AS received_n, SUM(CAST(Amount AS DECIMAL(18,2))) AS received_amount,
                  COUNT(DISTINCT UserID) AS distinct_senders FROM {_T} t WHERE RecipientID IS NOT NULL GROUP BY 1)
SELECT COALESCE(s.party, r.party) AS party,
  CAST(COALESCE(sent_n, 0) AS BIGINT) AS sent_n, CAST(COALESCE(sent_amount, 0) AS DOUBLE) AS sent_amount,
  CAST(COALESCE(distinct_recipients, 0) AS BIGINT) AS distinct_recipients,
  CAST(COALESCE(received_n, 0) AS BIGINT) AS received_n, CAST(COALESCE(received_amount, 0) AS DOUBLE) AS received_amount,
  CAST(COALESCE(distinct_senders, 0) AS BIGINT) AS distinct_senders
FROM s FULL OUTER JOIN r ON s.party = r.party"""

PROFILE_COVERAGE = f"""
WITH p AS (SELECT DISTINCT UserID FROM bank_transactions
           WHERE EventTime < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' AND UserID IS NOT NULL)
SELECT {_SPLIT} AS split, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(ps.UserID) AS BIGINT) AS sender_profiled, CAST(COUNT(pr.UserID) AS BIGINT) AS recipient_profiled
FROM p2p_transfers t LEFT JOIN p ps ON t.UserID = ps.UserID LEFT JOIN p pr ON t.RecipientID = pr.UserID
GROUP BY 1"""

PARTY_HISTORY_SNAPSHOT = f"""
SELECT UserID AS party, 'sender' AS role, CAST(COUNT(*) AS BIGINT) AS n,
  CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS amount_sum, MAX(EventTime) AS last_time,
  CAST(COUNT(DISTINCT RecipientID) AS BIGINT) AS counterparties
FROM {_T} t WHERE EventTime < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' AND UserID IS NOT NULL GROUP BY 1
UNION ALL
SELECT RecipientID, 'recipient', CAST(COUNT(*) AS BIGINT),
  CAST(COALESCE(SUM(CAST(Amount AS DECIMAL(18,2))), 0) AS DOUBLE), MAX(EventTime), CAST(COUNT(DISTINCT UserID) AS BIGINT)
FROM {_T} t WHERE EventTime < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' AND RecipientID IS NOT NULL GROUP BY 1"""

TRANSFERS_IN_ORDER = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_ORDER}) AS BIGINT) AS position, TransferID, EventTime, UserID, RecipientID, Amount, IsFraud
FROM {_T} t"""

PRECISION_RECALL_CURVE = f"""
SELECT ModelVersion, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM {_CURVE} c"""

ROC_CURVE = f"""
SELECT ModelVersion, threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM {_CURVE} c
UNION ALL SELECT DISTINCT ModelVersion, CAST('Infinity' AS DOUBLE), 0.0, 0.0 FROM {_SCORED} s"""

_SUMMARY = f"""(SELECT ModelVersion, CAST(SUM(pos + neg) AS BIGINT) AS rows, CAST(MAX(P) AS BIGINT) AS positives, CAST(MAX(N) AS BIGINT) AS negatives,
   CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN CAST(SUM(neg * (2 * tp - pos)) AS DOUBLE) / (2.0 * MAX(P) * MAX(N)) END AS roc_auc,
   CASE WHEN MAX(P) > 0 THEN SUM(CASE WHEN pos > 0 THEN pos * tp / (tp + fp) ELSE 0 END) / MAX(P) END AS average_precision
 FROM {_CURVE} c GROUP BY ModelVersion)"""

ROC_AUC = f"SELECT ModelVersion, rows, positives, negatives, roc_auc FROM {_SUMMARY} s"
AVERAGE_PRECISION = f"SELECT ModelVersion, positives, average_precision FROM {_SUMMARY} s"

METRICS_AT_THRESHOLD = f"""
SELECT c.ModelVersion, tp, fp, fn, tn, roc_auc, average_precision,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision_at_threshold,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall_at_threshold,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1_at_threshold,
  (tp + fp) / (tp + fp + fn + tn) AS positive_rate_at_threshold
FROM (SELECT ModelVersion,
        CAST(COUNT(*) FILTER (WHERE Score >= 0.5 AND IsFraud = 1) AS BIGINT) AS tp,
        CAST(COUNT(*) FILTER (WHERE Score >= 0.5 AND IsFraud = 0) AS BIGINT) AS fp,
        CAST(COUNT(*) FILTER (WHERE Score < 0.5 AND IsFraud = 1) AS BIGINT) AS fn,
        CAST(COUNT(*) FILTER (WHERE Score < 0.5 AND IsFraud = 0) AS BIGINT) AS tn
      FROM {_SCORED} s GROUP BY ModelVersion) c JOIN {_SUMMARY} m ON c.ModelVersion = m.ModelVersion"""

FLAG_AT_THRESHOLD = """
SELECT DISTINCT TransferID, ModelVersion, CASE WHEN isnan(Score) THEN NULL ELSE Score END AS Score,
  CAST(CASE WHEN Score IS NULL OR isnan(Score) THEN NULL WHEN Score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM transfer_scores"""

_PR = f"""(SELECT ModelVersion, threshold, tp / (tp + fp) AS precision, tp / P AS recall, tp, fp, P, N FROM {_CURVE} c WHERE P > 0)"""

THRESHOLD_MAX_PRECISION_AT_RECALL = f"""
SELECT ModelVersion, 'max_precision_at_recall' AS method, threshold, precision, recall, 0.7 AS min_recall_constraint
FROM {_PR} p
QUALIFY ROW_NUMBER() OVER (PARTITION BY ModelVersion ORDER BY (recall >= 0.7 AND precision > 0) DESC,
  CASE WHEN recall >= 0.7 AND precision > 0 THEN precision ELSE recall END DESC, threshold ASC) = 1"""

THRESHOLD_DISTANCE_TO_LINE = f"""
SELECT ModelVersion, 'distance_to_line' AS method, threshold, precision, recall, abs(recall + precision - 1) / sqrt(2.0) AS distance
FROM {_PR} p
QUALIFY ROW_NUMBER() OVER (PARTITION BY ModelVersion ORDER BY abs(recall + precision - 1) / sqrt(2.0) DESC, threshold ASC) = 1"""

THRESHOLD_DISTANCE_TO_IDEAL = f"""
SELECT ModelVersion, 'distance_to_ideal' AS method, threshold, precision, recall,
  sqrt((1 - recall) * (1 - recall) + (1 - precision) * (1 - precision)) AS distance
FROM {_PR} p
QUALIFY ROW_NUMBER() OVER (PARTITION BY ModelVersion ORDER BY sqrt((1 - recall) * (1 - recall) + (1 - precision) * (1 - precision)) ASC, threshold ASC) = 1"""

METRICS_AT_THRESHOLD_GRID = f"""
SELECT ModelVersion, threshold, tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  (tp + fp) / (tp + fp + fn + tn) AS positive_rate
FROM (SELECT s.ModelVersion, k / 100.0 AS threshold,
        CAST(COUNT(*) FILTER (WHERE Score >= k / 100.0 AND IsFraud = 1) AS BIGINT) AS tp,
        CAST(COUNT(*) FILTER (WHERE Score >= k / 100.0 AND IsFraud = 0) AS BIGINT) AS fp,
        CAST(COUNT(*) FILTER (WHERE Score < k / 100.0 AND IsFraud = 1) AS BIGINT) AS fn,
        CAST(COUNT(*) FILTER (WHERE Score < k / 100.0 AND IsFraud = 0) AS BIGINT) AS tn
      FROM {_SCORED} s, range(0, 101) r(k) GROUP BY s.ModelVersion, k) g"""

SPENDING_BY_FRAUD_ROLE = f"""SELECT fraud_role, MerchantType, COUNT(*) AS rows, COUNT(DISTINCT UserID) AS customers,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY fraud_role) AS row_share,
  CAST(SUM(CAST(Amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(Amount) AS amount_mean, MEDIAN(Amount) AS amount_median
FROM (SELECT *, CASE
    WHEN UserID IN (SELECT RecipientID FROM p2p_transfers WHERE IsFraud = 1 AND RecipientID IS NOT NULL) THEN 'recipient'
    WHEN UserID IN (SELECT UserID FROM p2p_transfers WHERE IsFraud = 1 AND UserID IS NOT NULL) THEN 'sender'
    ELSE 'none' END AS fraud_role FROM {_L})
GROUP BY fraud_role, MerchantType"""

TRACE_FRAUD_MONEY = """WITH RECURSIVE t AS (SELECT DISTINCT TransferID AS id, EventTime AS at, UserID AS source, RecipientID AS target, Amount AS amount, IsFraud
    FROM p2p_transfers WHERE EventTime IS NOT NULL AND UserID IS NOT NULL AND RecipientID IS NOT NULL AND Amount > 0 AND isfinite(Amount)),
  chain AS (SELECT id, id AS fraud_id, 0 AS step FROM t WHERE IsFraud = 1
    UNION SELECT b.id, c.fraud_id, c.step + 1 FROM chain c JOIN t a ON a.id = c.id
    JOIN t b ON b.source = a.target AND b.at > a.at AND b.at <= a.at + INTERVAL 24 HOUR AND b.amount <= a.amount)
SELECT id AS TransferID, MIN({'s': step, 'f': fraud_id}).f AS fraud_id, MIN(step) AS step FROM chain GROUP BY id"""

_HABIT_ROWS = f"""(SELECT *, CASE WHEN Amount > 0 AND isfinite(Amount) THEN ln(1 + Amount) END AS size,
  nfc_normalize(lower(trim(Country))) AS place, nfc_normalize(lower(trim(MerchantType))) AS kind,
  EventTime < TIMESTAMPTZ '2021-02-01 00:00:00+03:00' AS past FROM {_L} WHERE EventTime IS NOT NULL)"""

UNUSUAL_CARD_TRANSACTIONS = f"""WITH r AS {_HABIT_ROWS},
  m AS (SELECT UserID, MEDIAN(size) AS middle, LIST(DISTINCT place) AS places, LIST(DISTINCT kind) AS kinds FROM r WHERE past GROUP BY UserID),
  u AS (SELECT UserID, MEDIAN(abs(size - middle)) AS unit FROM r JOIN m USING (UserID) WHERE past GROUP BY UserID)
SELECT r.UserID, EventTime, CardID, MerchantID, Amount, (size - middle) / NULLIF(unit, 0) AS amount_deviation,
  CASE WHEN place IS NOT NULL AND m.UserID IS NOT NULL THEN CAST(NOT COALESCE(list_contains(places, place), FALSE) AS INTEGER) END AS new_country,
  CASE WHEN kind IS NOT NULL AND m.UserID IS NOT NULL THEN CAST(NOT COALESCE(list_contains(kinds, kind), FALSE) AS INTEGER) END AS new_merchant_type
FROM r LEFT JOIN m ON r.UserID = m.UserID LEFT JOIN u ON r.UserID = u.UserID WHERE NOT past"""

ORACLES = {
    "trace_fraud_money": TRACE_FRAUD_MONEY,
    "unusual_card_transactions": UNUSUAL_CARD_TRANSACTIONS,
    "spending_by_fraud_role": SPENDING_BY_FRAUD_ROLE,
    "sender_history_features": SENDER_HISTORY_FEATURES,
    "recipient_history_features": RECIPIENT_HISTORY_FEATURES,
    "first_contact_flag": FIRST_CONTACT_FLAG,
    "row_features": ROW_FEATURES,
    "user_profile": USER_PROFILE,
    "class_distribution": CLASS_DISTRIBUTION,
    "fraud_rate_by_hour": FRAUD_RATE_BY_HOUR,
    "fraud_rate_by_dayofweek": FRAUD_RATE_BY_DAYOFWEEK,
    "split_summary": SPLIT_SUMMARY,
    "split_amount_summary": SPLIT_AMOUNT_SUMMARY,
    "top_merchant_types": TOP_MERCHANT_TYPES,
    "user_amount_extremes": USER_AMOUNT_EXTREMES,
    "user_merchant_type_profile": USER_MERCHANT_TYPE_PROFILE,
    "counterparty_counts": COUNTERPARTY_COUNTS,
    "profile_coverage": PROFILE_COVERAGE,
    "party_history_snapshot": PARTY_HISTORY_SNAPSHOT,
    "transfers_in_order": TRANSFERS_IN_ORDER,
}
