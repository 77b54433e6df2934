"""Small synthetic input tables with many ties, nulls, duplicates and boundary values."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.schemas import INPUT_SCHEMAS, to_ddl

_CUSTOMER_IDS = [
    *map(str, range(1, 70)),
    "",
    " 7",
    "007",
    "7.0",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "ｚ",
    "😀",
    "x" * 21,
]
_COUNTRIES = ["UK", "UK", "UK", "uk", "UK ", "", None, None, "São Tomé", "y" * 51]
_PROBABILITIES = [
    None,
    0.0,
    0.125,
    0.49996,
    0.5,
    0.6,
    0.60004,
    0.60005,
    0.7,
    0.70003,
    0.9,
    1.0,
]
# 02:30 on this date does not exist in the test session's time zone (DST gap).
_LATEST_SALE = datetime(2024, 3, 10, 2, 30)
_SALE_AGES = [
    timedelta(days=days, hours=hours)
    for days in (0, 1, 9, 89, 90, 91, 181, 182, 364)
    for hours in (0, 2.5, 23)
]
_LOAD_DELAYS = [
    timedelta(days=days, seconds=seconds)
    for days in (0, 0, 1, 7, 200, -120)
    for seconds in (0, 1)
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write randomly generated edge-case tables with skewed keys.

    One customer has about a third of the invoice lines, and one (model, customer) pair a third of the predictions.
    """
    rng = random.Random(seed)
    lines = [_random_line(rng) for _ in range(600)]
    customer_ids = [*rng.sample(_CUSTOMER_IDS, 68), "no lines"]
    tables = {
        "invoice_lines": lines + lines[:60],
        "customer_scores": [
            {
                "customer_id": customer_id,
                "segment": rng.choice([None, -1, 0, 1, 2, 3, 9]),
                **_score(rng),
            }
            for customer_id in customer_ids
        ],
        "prediction_log": [
            _random_prediction(rng, prediction_id)
            for prediction_id in rng.sample(range(10**12), 500)
        ],
        "churn_models": [
            {
                "model_id": model_id,
                "family": "trees",
                "features": [],
                "threshold": threshold,
            }
            for model_id, threshold in [
                (1, 0.6),
                (2, None),
                (3, 1.0),
                (4, 0.0),
                (8, 0.5),
            ]
        ],
        "start_centers": [
            {
                "center_id": 9 - segment,
                "k": 4,
                "segment": segment,
                "z_recency": x,
                "z_frequency": 0,
                "z_monetary": 0,
            }
            for segment, x in enumerate([-1.0, 1.0, 1.0, 50.0])
        ],
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_line(rng: random.Random) -> dict:
    sold_at = _LATEST_SALE - rng.choice(_SALE_AGES)
    return {
        "invoice": rng.choice([None, "C1", "c1", " C1", "", *map(str, range(25))]),
        "stock_code": rng.choice([None, "", "a", "A ", "z" * 21, *"ABCDEFGHIJ"]),
        "description": rng.choice([None, "", "mug"]),
        "quantity": rng.choices(
            [None, -1, 0, 1, 2, 2**31 - 1], [5, 5, 5, 120, 60, 2]
        )[0],
        "invoice_date": rng.choices([None, sold_at], [1, 9])[0],
        "price": rng.choices(
            [None, *map(Decimal, ["0", "0.05", "2.50", "99999999.99"])],
            [3, 3, 40, 40, 3],
        )[0],
        "customer_id": rng.choices([None, "10", rng.choice(_CUSTOMER_IDS)], [1, 7, 13])[
            0
        ],
        "country": rng.choice(_COUNTRIES),
        "loaded_at": sold_at + rng.choice(_LOAD_DELAYS),
    }


def _score(rng: random.Random) -> dict:
    return {
        "churn_probability": rng.choice(_PROBABILITIES),
        "scored_at": _LATEST_SALE - rng.choice(_SALE_AGES[::6]),
    }


def _random_prediction(rng: random.Random, prediction_id: int) -> dict:
    model_id, customer_id = (
        (1, "10")
        if prediction_id % 3 == 0
        else (rng.randint(1, 6), rng.choice([*_CUSTOMER_IDS, "new"]))
    )
    labels = {3: [1], 4: [0], 6: [None]}.get(model_id, [None, 0, 0, 1, 1])
    id_fields = {
        "prediction_id": prediction_id,
        "model_id": model_id,
        "customer_id": customer_id,
    }
    return {**id_fields, **_score(rng), "churn": rng.choice(labels)}
