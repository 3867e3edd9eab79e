"""DuckDB SQL equivalents of the weight-of-evidence jobs."""

from riskloom.plans.inputs_sql import CATEGORIES, LABELLED, union_for

_NUMERIC_COLUMNS = "amount value transaction_hour"
_CATEGORICAL_COLUMNS = f"{CATEGORIES} pricing_strategy transaction_month"

_NUMERIC_VALUES = union_for(
    _NUMERIC_COLUMNS,
    "SELECT '{c}' AS feature, {c}::DOUBLE AS x, is_high_risk FROM labelled",
)
_CATEGORICAL_VALUES = union_for(
    _CATEGORICAL_COLUMNS,
    "SELECT '{c}' AS feature, {c}::VARCHAR AS level, is_high_risk FROM labelled",
)

# Aggregate expression that returns the distinct decile edges of ``x``.
DECILE_EDGES = """coalesce(list_sort(list_distinct(list_select(
    list(x ORDER BY x) FILTER (x IS NOT NULL),
    [{}]))), [])""".format(
    ", ".join(f"{k} * (count(x) - 1) // 10 + 1" for k in range(1, 10))
)

_SHARES = """
    (events + if(least(events, non_events) = 0, 0.5, 0)::DOUBLE)
        / (SELECT nullif(count(*), 0) FROM labelled WHERE is_high_risk = 1) AS event_share,
    (non_events + if(least(events, non_events) = 0, 0.5, 0)::DOUBLE)
        / (SELECT nullif(count(*), 0) FROM labelled WHERE is_high_risk = 0) AS non_event_share
"""

_BINS = f"""{LABELLED},
numbers AS ({_NUMERIC_VALUES}),
cuts AS (SELECT feature, {DECILE_EDGES} AS edges FROM numbers GROUP BY feature),
placed AS (
    SELECT feature, if(x IS NULL, 0, 1 + len(list_filter(edges, lambda e: e < x))) AS bin_no,
        NULL::VARCHAR AS level, list_min(list_filter(edges, lambda e: e >= x)) AS upper_edge,
        is_high_risk
    FROM numbers JOIN cuts USING (feature)
    UNION ALL
    SELECT feature,
        if(level IS NULL, 0, dense_rank() OVER (PARTITION BY feature ORDER BY level NULLS LAST)),
        level, NULL, is_high_risk
    FROM ({_CATEGORICAL_VALUES})
),
counted AS (
    SELECT feature, bin_no::INT AS bin_no, level, upper_edge,
        count(*) FILTER (is_high_risk = 1) AS events,
        count(*) FILTER (is_high_risk = 0) AS non_events
    FROM placed GROUP BY ALL
),
bins AS (
    SELECT *, ln(non_event_share / event_share) AS woe FROM (SELECT *, {_SHARES} FROM counted)
)"""

WOE_BINS = f"WITH {_BINS} SELECT * EXCLUDE (event_share, non_event_share) FROM bins"

_WEIGHTS = (
    [f"""coalesce((SELECT woe FROM bins JOIN cuts USING (feature) WHERE feature = '{c}'
        AND bin_no = if({c} IS NULL, 0, 1 + len(list_filter(edges, lambda e: e < {c})))
    ), 0) AS {c}_woe""" for c in _NUMERIC_COLUMNS.split()]
    + [
        f"""coalesce((SELECT woe FROM bins WHERE feature = '{c}'
        AND level IS NOT DISTINCT FROM {c}::VARCHAR), 0) AS {c}_woe"""
        for c in _CATEGORICAL_COLUMNS.split()
    ]
)

WOE_ENCODE_TRANSACTIONS = (
    f"WITH {_BINS} SELECT transaction_id, {', '.join(_WEIGHTS)} FROM timed"
)

INFORMATION_VALUE = f"""
WITH {_BINS},
summed AS (
    SELECT feature, count(*) AS bins,
        sum((non_event_share - event_share) * woe) AS information_value
    FROM bins GROUP BY feature
)
SELECT *, row_number() OVER (
    ORDER BY round(information_value, 9) DESC NULLS LAST, feature)::INT AS iv_rank
FROM summed
"""

# Max-min formula for isotonic regression: the increasing fit at bin i is the max over lo <= i of
# the min over hi >= i of the pooled rate of bins lo..hi. Negate the rates for a decreasing fit.
MONOTONIC_WOE_BINS = f"""
WITH {_BINS},
start AS (
    SELECT feature, bin_no, events, non_events, unnest([1, -1]) AS sign
    FROM bins WHERE level IS NULL AND bin_no > 0
),
spans AS (
    SELECT feature, sign, a.bin_no AS lo, b.bin_no AS hi,
        sign * sum(b.events) OVER w / sum(b.events + b.non_events) OVER w AS rate
    FROM start a JOIN start b USING (feature, sign) WHERE b.bin_no >= a.bin_no
    WINDOW w AS (PARTITION BY feature, sign, a.bin_no ORDER BY b.bin_no)
),
fitted AS (
    SELECT feature, sign, bin_no, events, non_events, max(rate) AS fit
    FROM (
        SELECT start.*, lo, min(rate) AS rate FROM start JOIN spans USING (feature, sign)
        WHERE bin_no BETWEEN lo AND hi GROUP BY ALL
    ) GROUP BY ALL
),
chosen AS (
    SELECT feature, sign FROM fitted GROUP BY feature, sign
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY
        round(sum((events + non_events) * pow(events / (events + non_events) - sign * fit, 2)), 9),
        sign DESC) = 1
),
merged AS (
    SELECT feature, min(bin_no) AS first_bin, max(bin_no) AS last_bin,
        if(sign = 1, 'rising', 'falling') AS direction,
        sum(events)::BIGINT AS events, sum(non_events)::BIGINT AS non_events
    FROM fitted JOIN chosen USING (feature, sign) GROUP BY feature, sign, fit
)
SELECT * EXCLUDE (event_share, non_event_share), ln(non_event_share / event_share) AS woe
FROM (SELECT *, {_SHARES} FROM merged)
"""
