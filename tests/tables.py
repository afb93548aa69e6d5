"""Helpers for building small test tables. All people, cards, merchants and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from cardlens import schema
from cardlens.sources.literals import create_literal_df
from cardlens.star.model import Star

SCHEMAS = {
    **schema.STAR_SCHEMAS,
    schema.STAGING_TABLE: schema.STAGING_SCHEMA,
    schema.ARCHIVE_TABLE: schema.ARCHIVE_SCHEMA,
}

CSV_HEADER = "," + ",".join(schema.STAGING_SCHEMA.names)

DEFAULT_TRANSACTION = {
    "trans_datetime": "2019-01-05 22:10:00",
    "cc_num": 1,
    "merchant": "Fox, Inc",
    "category": "grocery",
    "amt": "10.00",
    "first_name": "Ada",
    "last_name": "Lee",
    "gender": "F",
    "street": "1 Elm St",
    "city": "Elmton",
    "state": "AA",
    "zip": 1000,
    "lat": "40",
    "lng": "-90",
    "city_pop": 500,
    "job": "nurse",
    "dob": "1980-05-17",
    "trans_num": "t1",
    "unix_time": 0,
    "merch_lat": "40",
    "merch_lng": "-90",
    "is_fraud": 0,
}


def _coerce_record(record: dict, table_schema: StructType) -> dict:
    """Project the record onto ``table_schema``, filling missing fields with null and casting decimal fields."""
    values = {name: record.get(name) for name in table_schema.names}
    for field in table_schema:
        if isinstance(field.dataType, DecimalType) and values[field.name] is not None:
            values[field.name] = Decimal(str(values[field.name]))
    return values


def make_table_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    return create_literal_df(
        spark,
        [
            tuple(_coerce_record(record, SCHEMAS[table_name]).values())
            for record in records
        ],
        SCHEMAS[table_name],
    )


def make_staging_df(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build a staging DataFrame with one row per dict of overrides to ``DEFAULT_TRANSACTION``."""
    return make_table_df(
        spark,
        schema.STAGING_TABLE,
        [{**DEFAULT_TRANSACTION, **overrides} for overrides in row_overrides],
    )


def make_csv_line(quoting: int = csv.QUOTE_MINIMAL, **overrides) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        [0, *{**DEFAULT_TRANSACTION, **overrides}.values()]
    )
    return buffer.getvalue()


def make_archive_records(lines_by_file: dict[int, list[str | None]]) -> list[dict]:
    """Build an archive record for each line of each file. ``None`` marks a missing line."""
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "delivered_at": datetime(2021, 5, 1) + timedelta(line_no),
            "line_text": text,
        }
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def make_date_attributes(timestamp: datetime) -> dict:
    parts = {
        name: getattr(timestamp, name) for name in ("year", "month", "day", "hour")
    }
    return {
        "full_date": timestamp,
        **parts,
        "weekday": f"{timestamp:%A}",
        "is_weekend": int(timestamp.weekday() > 4),
    }


def make_star(spark: SparkSession, *facts: dict) -> Star:
    """Build a star schema from denormalized facts: dicts of fact and dimension columns, with the timestamp in ``at``."""
    defaults = {
        "customer_id": 1,
        "merchant_id": 1,
        "category": "grocery",
        "amount": 10,
        "is_fraud": 0,
    }
    rows = [
        {
            **defaults,
            **make_date_attributes(
                datetime.fromisoformat(fact.get("at", "2019-01-05 12:00"))
            ),
            "transaction_id": row_id,
            "date_id": row_id,
            "trans_num": f"t{row_id}",
            **fact,
        }
        for row_id, fact in enumerate(facts, start=1)
    ]

    def load_table(table_name: str) -> DataFrame:
        primary_key = SCHEMAS[table_name].names[0]
        return make_table_df(
            spark,
            table_name,
            list(
                {
                    row[primary_key]: row
                    for row in rows
                    if row[primary_key] is not None
                }.values()
            ),
        )

    return Star(load_table)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order.

    Decimals, dates and timestamps are converted to strings to keep expected values short.
    """
    return [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in (df.select(*columns) if columns else df).collect()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the result of ``collect_rows`` in ascending order, nulls first."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Tables not in ``tables`` are empty."""
    for table_name, table_schema in SCHEMAS.items():
        records = [
            _coerce_record(record, table_schema)
            for record in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table_schema)),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


_COLUMN_VALUE_CHOICES = {
    "first_name": [
        "José",
        "jose",
        "JOSE ",
        "Jose\N{COMBINING ACUTE ACCENT}",
        " Jose",
        "Ada",
        "x" * 51,
    ],
    "last_name": ["Strauß", "STRAUSS", "Lee"],
    "street": ["1 Elm St", "1 elm st  ", '2 "Oak", Rear'],
    "gender": ["F", "f", "M", "M  ", "unstated"],
    "job": ["baker", "Baker", "Zoologist", "éditor", "", "NA", "j" * 100 + " "],
    "city": ["Elmton", "ELMTON", "Åby", "商店"],
    "state": ["AA", "aa", "BB", "CCC"],
    "city_pop": [500, 500, 500, 2**31 - 1],
    "lat": ["40.000001", "40.2", "-95", "0"],
    "lng": ["-90", "-90.000001", "179.9", "0"],
    "dob": [
        "1955-06-30",
        "1955-7-1",
        "2000-02-29",
        "1999-02-29",
        "unknown",
        "0000-00-00",
    ],
    "date_of_birth": [
        date(1955, 6, 30),
        date(1955, 7, 1),
        date(1995, 6, 30),
        date(1995, 7, 1),
        date(2030, 1, 1),
    ],
    "merchant": [
        "Fox, Inc",
        "Fox, Inc",
        "FOX, INC",
        " Fox, Inc",
        'Owl "Ltd"',
        "Café\\",
    ],
    "category": [
        "cafés",
        "CAFES",
        "cafés ",
        "fuel",
        "fuel",
        "Online_Shopping",
        "online_shopping",
        "travel",
    ],
    "merch_lat": ["40.000001", "40.000002", "40.5", "43", "0", "91"],
    "merch_lng": ["-90.000001", "-90.000002", "-179.9", "0"],
}
_AMOUNTS = [
    "-20.05",
    "0",
    "9.99",
    "10",
    "10",
    "10",
    "50",
    "50.01",
    "100",
    "100.01",
] * 4 + ["500", "500.01", "9000"]
_TIME_GAPS_SECONDS = [
    0,
    0,
    1,
    299,
    300,
    301,
    1800,
    1801,
    3599,
    3600,
    86_399,
    86_400,
    172_800,
]
_INVALID_TIMESTAMPS = [
    "2019-02-30 10:00:00",
    "2019-03-01 24:00:00",
    "2019-03-01T10:00:00",
    "2019-03-01 10:00:00 ",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all six input tables.

    Low-cardinality columns make ties, boundary values, nulls and spelling variants frequently occur together.
    """
    rng = random.Random(seed)

    def generate_record(**overrides) -> dict:
        values = {
            **{
                name: rng.choice(options)
                for name, options in _COLUMN_VALUE_CHOICES.items()
            },
            **overrides,
        }
        return {
            name: None if rng.random() < 0.04 else value
            for name, value in values.items()
        }

    def generate_timestamps(count: int, gaps_seconds: list[int]) -> list[datetime]:
        """Generate timestamps starting inside New York's spring daylight saving time gap."""
        timestamps = [datetime(2019, 3, 10, 2, 30)]
        while len(timestamps) < count:
            timestamps.append(
                timestamps[-1] + timedelta(seconds=rng.choice(gaps_seconds))
            )
        return timestamps

    def generate_transaction(timestamp: datetime) -> dict:
        unpadded = "{}-{}-{} {}:{}:{}".format(*timestamp.timetuple())
        timestamp_str = rng.choice(
            [str(timestamp)] * 12 + [unpadded] * 3 + [rng.choice(_INVALID_TIMESTAMPS)]
        )
        row = generate_record(
            trans_datetime=timestamp_str,
            cc_num=rng.choice([1, 1, 1, 2, 2**63 - 1, rng.randrange(3, 60)]),
            amt=rng.choice(_AMOUNTS),
            zip=1000,
            trans_num=f"n{rng.randrange(450)}",
            unix_time=rng.randrange(-5, 5),
            is_fraud=rng.choice([0, 0, 0, 1, 1, 2]),
        )
        return {name: row[name] for name in schema.STAGING_SCHEMA.names}

    staging = [
        generate_transaction(timestamp)
        for timestamp in generate_timestamps(
            500, _TIME_GAPS_SECONDS[:6] * 3 + _TIME_GAPS_SECONDS
        )
    ]
    staging += [
        {**row, "trans_num": f"again-{i}"} for i, row in enumerate(staging[::25])
    ]
    staging += [staging[0]] * 200 + staging[::10]
    rng.shuffle(staging)

    dates = generate_timestamps(200, [*_TIME_GAPS_SECONDS, 30 * 86_400, 45 * 86_400])
    facts = [
        generate_record(
            customer_id=rng.choice([1, rng.randrange(1, 44), rng.randrange(1, 44)]),
            merchant_id=rng.choice([2**40, rng.randrange(1, 22), rng.randrange(1, 22)]),
            date_id=rng.randrange(1, 205),
            amount=rng.choice(_AMOUNTS),
            trans_num=f"n{rng.randrange(200, 900)}",
            is_fraud=rng.choice([0] * 12 + [1] * 3 + [2]),
        )
        for _ in range(700)
    ]
    lines = [
        make_csv_line(rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), **row)
        for row in staging[:60]
    ]
    malformed_lines = [
        "",
        CSV_HEADER,
        lines[0][:45],
        lines[1] + ",extra",
        make_csv_line(amt="$1"),
        make_csv_line(zip=2**31),
        "a\nb",
    ]
    lines_by_file = {
        1: [CSV_HEADER, *lines[:40], *malformed_lines],
        2: [chr(0xFEFF) + CSV_HEADER, *lines[40:]],
        3: [CSV_HEADER + ",extra", *lines[:3]],
        4: [CSV_HEADER],
        5: [None, *lines[:3]],
        6: [lines[0], lines[0], lines[1]],
        7: [chr(0xFEFF) + CSV_HEADER, *lines[40:]],
        8: [chr(0xFEFF) + CSV_HEADER, *reversed(lines[40:])],
    }
    merchants = [
        generate_record(merchant_name=rng.choice(_COLUMN_VALUE_CHOICES["merchant"]))
        for _ in range(20)
    ]
    return {
        schema.STAGING_TABLE: staging,
        schema.ARCHIVE_TABLE: make_archive_records(lines_by_file),
        schema.CUSTOMER_TABLE: [
            {**generate_record(), "customer_id": customer_id}
            for customer_id in range(1, 41)
        ],
        schema.MERCHANT_TABLE: [
            {**row, "merchant_id": i or 2**40} for i, row in enumerate(merchants)
        ],
        schema.DATE_TABLE: [
            {**generate_record(**make_date_attributes(timestamp)), "date_id": i}
            for i, timestamp in enumerate(dates, 1)
        ],
        schema.FACT_TABLE: [
            {**row, "transaction_id": i * 2**30} for i, row in enumerate(facts)
        ],
    }
