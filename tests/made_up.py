"""Synthetic test data, including deliberately corrupted rows. Contains no real data."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from riskloom.schemas import REQUEST_FIELDS, TRANSACTION_SCHEMA

START_TIME = datetime(2024, 11, 1)
HEADER = ",".join(name.title().replace("_", "") for name in TRANSACTION_SCHEMA.names)

# Levels that differ only in case, whitespace or Unicode normalization form, and two that sort
# differently by code point than by UTF-16 code unit.
CATEGORY_LEVELS = [
    "a b",
    "a-b",
    "A_B",
    "a_b ",
    "",
    "café",
    "café",
    "～",
    "\U0001f381",
    "it's",
]

# Month boundaries, the snapshot dates used by the jobs, and a time in New York's DST gap.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 3, 1),
    datetime(2025, 3, 1, 0, 0, 0, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 6, 15, 12),
]


def make_transaction(number, customer="c1", amount=100.0, time=START_TIME, **overrides):
    return {
        "transaction_id": f"t{number}",
        "batch_id": f"b{number}",
        "account_id": f"account of {customer}",
        "subscription_id": "s1",
        "customer_id": customer,
        "currency_code": "XTS",
        "country_code": 999,
        "provider_id": "p1",
        "product_id": "item",
        "product_category": "misc",
        "channel_id": "web",
        "amount": amount,
        "value": None if amount is None else abs(amount),
        "transaction_start_time": time,
        "pricing_strategy": 2,
        "fraud_result": 0,
    } | overrides


def make_csv_record(number, **overrides):
    """Build a transaction CSV record, writing ``overrides`` verbatim without quoting or escaping."""
    return ",".join(
        "" if v is None else str(v)
        for v in (make_transaction(number) | overrides).values()
    )


def make_csv_line(line_id, text, day=0):
    delivered_at = START_TIME + timedelta(days=day)
    return dict(
        line_id=line_id,
        file_name=f"day{day}.csv",
        delivered_at=delivered_at,
        raw_line=text,
    )


def make_request_fields(**overrides):
    return (
        dict(zip(REQUEST_FIELDS, (900.0, 90.0, 10, 25.0, 14, 3), strict=True))
        | overrides
    )


def make_request(number, **overrides):
    return {
        "request_id": number,
        "requested_at": START_TIME,
        "customer_id": "c1",
    } | make_request_fields(**overrides)


def make_api_call(number, body, endpoint="/predict"):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "call_id": number,
        "received_at": START_TIME,
        "endpoint": endpoint,
        "body": text,
    }


def score(number, probability, customer="c1", model="m", time=START_TIME):
    return dict(
        score_id=number,
        model_name=model,
        customer_id=customer,
        scored_at=time,
        risk_probability=probability,
    )


def label(customer, is_high_risk, **overrides):
    return {"customer_id": customer, "is_high_risk": is_high_risk} | overrides


def make_run(run_id, status=3, **overrides):
    return {
        "run_id": run_id,
        "experiment_id": 1,
        "run_name": "random_forest",
        "status": status,
        "lifecycle_stage": "active",
        "start_time": START_TIME,
        "end_time": None if status == 1 else START_TIME + timedelta(seconds=90.25),
        "params": [],
    } | overrides


def make_metric(run_id, name, value, step=0, offset_seconds=0):
    logged_at = START_TIME + timedelta(seconds=offset_seconds)
    return dict(
        run_id=run_id,
        metric_name=name,
        metric_value=value,
        logged_at=logged_at,
        step=step,
    )


def weights():
    terms = [
        ("intercept", 0.4, 0.5),
        ("total_transaction_amount", -0.001, 900.0),
        ("transaction_count", 0.1, 10.0),
        ("transaction_hour", -0.05, 14.0),
        ("transaction_month", 0.05, 3.0),
        ("Transaction_Hour", 9.0, 0.0),
    ]
    return [
        dict(feature=name, weight=weight, center=center)
        for name, weight, center in terms
    ]


def trees(rng):
    """Generate unbalanced trees with missing nodes, thresholds and row counts, and unknown features."""
    return [
        {
            "tree_id": tree_id,
            "node_no": node_no,
            "feature": rng.choice([*REQUEST_FIELDS * 3, "unknown", None]),
            "threshold": rng.choice(
                [2.0, 3.0, 10.0, 14.0, 25.0, 90.0, 900.0, 5.5, 7.0, None]
            ),
            "risk_share": rng.random(),
            "train_rows": rng.choice([0, -1, *range(1, 20)]),
        }
        for tree_id in range(8)
        for node_no in range(2 if tree_id == 0 else 1, 32)
        if rng.random() < 0.93
    ]


def make_cluster_centers():
    rows = [
        (7, 5.0, 90.0, 9000.0),
        (2, 60.0, 3.0, 0.0),
        (4, 60.0, 3.0, 0.0),
        (0, 10.0, 8.0, 700.0),
    ]
    scales = dict(recency_scale=30.0, frequency_scale=0.0, monetary_scale=2000.0)
    return [
        dict(cluster_id=i, recency=r, frequency=f, monetary=m, **scales)
        for i, r, f, m in rows
    ]


def make_edge_case_tables():
    """Build tables with nulls, ties, duplicates and skew: one customer has a third of the rows."""
    rng = random.Random(5)

    def nullable_choice(*choices):
        return None if rng.random() < 0.1 else rng.choice(choices)

    def random_customer_id():
        return (
            "hot"
            if rng.random() < 0.35
            else nullable_choice("", "C1", *[f"c{n}" for n in range(40)])
        )

    def random_timestamp():
        boundary_timestamp = rng.choice(BOUNDARY_TIMESTAMPS)
        return rng.choice(
            [boundary_timestamp, START_TIME + timedelta(minutes=rng.randrange(200_000))]
        )

    def random_amount():
        typical_values = [rng.gauss(100, 400) for _ in range(9)]
        return nullable_choice(nan, inf, -inf, 0.0, -0.0, 0.1, 50.0, *typical_values)

    def random_probability():
        typical_values = [rng.random() for _ in range(8)]
        return nullable_choice(nan, -1.0, 1.5, 0.0, 0.3, 0.5, 0.7, 1.0, *typical_values)

    def add_duplicates(rows):
        all_rows = [
            *rows,
            *rng.choices(rows, k=len(rows) // 10),
            *[rows[0]] * (len(rows) // 4),
        ]
        return rng.sample(all_rows, len(all_rows))

    txns = [
        make_transaction(0, "hot", 75.0),
        make_transaction(1, None, 1e9, datetime(2025, 7, 1, 6)),
    ]
    txns += [
        make_transaction(2, "no time", time=None),
        make_transaction(3, "no amount", None),
    ]
    txns += [
        make_transaction(
            number,
            random_customer_id(),
            random_amount(),
            nullable_choice(random_timestamp()),
            value=random_amount(),
            provider_id=nullable_choice("p1", "p2", "p10"),
            product_id=nullable_choice("item", "x" * 3000, f"rare{number % 15}"),
            product_category=nullable_choice(*CATEGORY_LEVELS),
            channel_id=nullable_choice("web", "app", "all"),
            pricing_strategy=nullable_choice(1, 2, 10, -1),
            fraud_result=nullable_choice(0, 0, 0, 1, 2),
        )
        for number in range(4, 400)
    ]

    csv_overrides = [
        {},
        {"amount": "NaN", "value": "1e999"},
        {"customer_id": None, "amount": '""'},
        {"product_category": '"a, ""b"""'},
        {"transaction_start_time": "2025-03-09T02:30:00Z"},
        {"transaction_start_time": "2025-02-29 00:00:00"},
        {"amount": "1O"},
        {"transaction_id": None},
        {"channel_id": "one,too many"},
    ]
    raw_lines = [
        HEADER,
        "",
        make_csv_record(3, customer_id="no amount", account_id="account of no amount"),
    ]
    raw_lines += [
        make_csv_record(
            rng.randrange(360, 440),
            **{"customer_id": random_customer_id()} | rng.choice(csv_overrides),
        )
        for _ in range(200)
    ]

    labelled_customers = [
        "hot",
        "",
        "no time",
        "no amount",
        "no trade",
        *[f"c{n}" for n in range(36)],
    ]
    classes = [0, 1, 1, 0, 1, 2, *[rng.choice([0, 0, 1]) for _ in range(35)]]
    run_params = [{"name": "C", "setting": "1"}, {"name": "a", "setting": None}, None]
    return {
        "txns": add_duplicates(txns),
        "csv_lines": [
            make_csv_line(n, text, rng.randrange(3)) for n, text in enumerate(raw_lines)
        ],
        "risk_labels": [
            label(
                customer,
                c,
                review_outcome=f"class {c}",
                limit_factor=nullable_choice(1.0 - c, 1.0 - c, nan),
            )
            for customer, c in zip(labelled_customers, classes, strict=True)
        ],
        "score_requests": add_duplicates(
            [make_request(0), make_request(1, total_transaction_amount=-1e300)]
            + [
                make_request(
                    number,
                    customer_id=random_customer_id(),
                    total_transaction_amount=nullable_choice(
                        900.0, 1e300, 5.0, -20.0, nan
                    ),
                    std_transaction_amount=rng.choice([25.0, 3.0, 0.0, 100.0, -inf]),
                    transaction_count=nullable_choice(-1, 0, 7, 10, 30),
                    transaction_hour=rng.choice([0, 3, 14, 23, 24]),
                    transaction_month=rng.choice([0, 1, 3, 6, 12]),
                )
                for number in range(2, 150)
            ]
        ),
        "score_log": add_duplicates(
            [score(0, 0.23, "hot", "one class"), score(1, None, model="always failing")]
            + [
                score(
                    number,
                    random_probability(),
                    random_customer_id(),
                    rng.choice(["m", "m", "M", "\U0001f381"]),
                    random_timestamp(),
                )
                for number in range(2, 400)
            ]
        ),
        "train_runs": [
            make_run(
                f"r{number}",
                rng.choice([1, 2, 3, 3, 3, 3, 4, 5]),
                experiment_id=rng.randrange(5),
                run_name=rng.choice(["boosted_trees", "logistic_regression", "a", "z"]),
                lifecycle_stage=rng.choice(["active", "active", "active", "deleted"]),
                start_time=START_TIME - timedelta(days=rng.randrange(2)),
                params=nullable_choice(rng.choices(run_params, k=rng.randrange(4))),
            )
            for number in range(80)
        ],
        "run_metrics": add_duplicates(
            [
                make_metric(
                    f"r{rng.randrange(90)}",
                    rng.choice(["roc_auc", "roc_auc", "accuracy", "recall", "ROC_AUC"]),
                    rng.choice([0.0, 0.99, 1.0, nan, inf]),
                    rng.randrange(2),
                    rng.randrange(2),
                )
                for _ in range(500)
            ]
        ),
        "model_weights": weights(),
        "model_trees": trees(rng),
        "segment_centers": make_cluster_centers(),
    }


def make_degenerate_tables():
    """Build minimal tables with all-null and constant columns, one class and no model parameters."""
    null_fields = dict.fromkeys(
        ["value", "pricing_strategy", "product_id", "currency_code"]
    )
    timestamps = [START_TIME, START_TIME, BOUNDARY_TIMESTAMPS[2], None]
    return {
        "txns": [
            make_transaction(n, f"c{n % 2}", 0.1, time, **null_fields)
            for n, time in enumerate(timestamps)
        ],
        "csv_lines": [make_csv_line(1, HEADER), make_csv_line(2, "not a record")],
        "risk_labels": [label("c0", 1), label("c1", 1)],
        "score_requests": [make_request(1)],
        "api_calls": [make_api_call(1, make_request_fields())],
        "score_log": [score(1, 0.5)],
        "train_runs": [make_run("r1", params=None)],
        "run_metrics": [],
        "model_weights": [],
        "model_trees": [],
        "segment_centers": make_cluster_centers()[:1],
    }
