"""Small synthetic input tables covering edge cases: ties, nulls, duplicates and boundary values."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfspark.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

TRANSLATION = {
    "casa": "housewares",
    "lar": "housewares",
    "cama": "bed_bath_table",
    "moveis": "furniture_decor",
    "mudo": "never_reviewed",
    "gratis": "never_priced",
    "tudo": "ALL",
    "raro": "50%/a=b: é",
    "vazio": "never_sold",
}
PRICES = [None, *"-5 0 0.01 10 20 24.99 25 40 49.99 50 80 99.99 100 160 999.95".split()]
# Free-text values chosen to stress quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    'say "hi", ok',
    "a\nb",
    "a\r\nb",
    "\r",
    "back\\",
    '\\"',
    "\ttab ",
    "盒🙂",
    "#1",
]
EDGE_CASE_STRINGS.append("x" * 40_000)
BOUNDARY_DAYS = [
    "2017-10-15",
    "2017-10-23",
    "2017-11-20",
    "2017-11-24",
    "2017-11-27",
    "2018-01-01",
    "2018-02-18",
    "2018-03-01",
    "2018-04-01",
    "2018-06-04",
    "2018-06-15",
]
ONE_MICROSECOND = timedelta(microseconds=1)


def write_input_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet, empty unless ``tables`` has rows for it."""
    for name, ddl in SCHEMAS.items():
        tokens = ddl.split()
        arrow_schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype.rstrip(",")]
                for column, dtype in zip(tokens[::2], tokens[1::2])
            }
        )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(
    seed: int, order_count: int = 400
) -> dict[str, list[tuple]]:
    """Generate rows for all input tables. Keys are unique and non-null only where the source exports guarantee it."""
    rng = random.Random(seed)
    return {
        **_generate_marketplace_tables(rng, order_count),
        **_generate_ledger_tables(rng),
        "whatif_scenarios": _generate_scenarios(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    match rng.randrange(4):
        case 0:
            return (
                datetime.fromisoformat(rng.choice(BOUNDARY_DAYS))
                + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
            )
        case 1:
            return datetime(2017, 11, 10) + timedelta(hours=rng.randrange(17 * 24))
        case _:
            return datetime(2017, 8, 1) + timedelta(hours=12 * rng.randrange(670))


def _generate_marketplace_tables(
    rng: random.Random, order_count: int
) -> dict[str, list[tuple]]:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.1 else value

    def to_decimal(text: str | None) -> Decimal | None:
        return text and Decimal(text)

    def add_random_offset(start: datetime, *day_offsets: int) -> datetime:
        return (
            start
            + timedelta(days=rng.choice(day_offsets))
            + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
        )

    categories = ["casa"] * 8 + [
        "lar",
        "cama",
        "cama",
        "moveis",
        "mudo",
        "gratis",
        "tudo",
        "raro",
        None,
        "",
        " \t",
        "CASA",
    ]
    category_by_product = {
        f"{rng.choice('pPé🙂')}{n}": categories[n % len(categories)] for n in range(60)
    }
    sizes = [0, -1, 5, 20, 900]
    products = [
        (key, category, *[maybe_null(rng.choice(sizes)) for _ in range(7)])
        for key, category in category_by_product.items()
    ]
    prices_by_product = {
        key: rng.sample(PRICES, 3) for key in [*category_by_product, "unlisted"]
    }
    sellers = ["s1", "s2", "s3", "S3", "s10"] * 8 + [f"t{n}" for n in range(25)]

    items = []
    headers = []
    reviews = []
    customers = []
    for i in range(order_count):
        order_id = f"o{i}"
        customer_id = f"c{i}"
        purchased_at = _random_timestamp(rng)
        basket = rng.choices(
            list(prices_by_product),
            k=rng.choice([0, 1, 1, 1, 2, 2, 3, 4]) if i % 97 else 40,
        )
        for order_item_id, product_id in enumerate(basket, 1):
            price = (
                None
                if category_by_product.get(product_id) == "gratis"
                else to_decimal(rng.choice(prices_by_product[product_id]))
            )
            freight = to_decimal(rng.choice([None, "0", "-1", "1.25", "5", "12.51"]))
            item = (
                order_id,
                order_item_id,
                product_id,
                rng.choice(sellers),
                maybe_null(purchased_at),
                price,
                freight,
            )
            items += [item] * rng.choice([1, 1, 2, 4])

        delivered_at = add_random_offset(purchased_at, -1, 0, 3, 10)
        if rng.random() < 0.95:
            status = rng.choice(
                ["delivered"] * 15 + ["Delivered", "delivered ", "canceled"]
            )
            estimated_delivery = datetime.combine(
                add_random_offset(purchased_at, 3, 10).date(), datetime.min.time()
            )
            headers.append(
                (
                    order_id,
                    customer_id,
                    status,
                    purchased_at,
                    None,
                    maybe_null(purchased_at),
                    maybe_null(delivered_at),
                    maybe_null(estimated_delivery),
                )
            )
        if rng.random() < 0.95:
            state = rng.choice(["AA", "AA", "BB", "aa", "unknown", "", None])
            customer_unique_id = f"u{rng.randrange(order_count // 2)}"
            customers.append(
                (
                    customer_id,
                    customer_unique_id,
                    maybe_null("007"),
                    rng.choice(EDGE_CASE_STRINGS[:9]),
                    state,
                )
            )
        if all(category_by_product.get(product_id) != "mudo" for product_id in basket):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                comment_fields = (
                    rng.choice(EDGE_CASE_STRINGS[:-1]),
                    rng.choice(EDGE_CASE_STRINGS),
                )
                review_fields = (
                    maybe_null(rng.randint(1, 5)),
                    *comment_fields,
                    maybe_null(purchased_at),
                    add_random_offset(delivered_at, -120, 0, 2, 14, 120),
                )
                reviews += [
                    (f"r{rng.randrange(order_count * 2)}", order_id, *review_fields)
                ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(items)
    return {
        "order_items": items,
        "order_headers": headers,
        "order_reviews": reviews,
        "order_customers": customers,
        "products": products,
        "category_translation": list(TRANSLATION.items()),
    }


def _generate_scenarios(rng: random.Random) -> list[tuple]:
    def random_number(*typical_values: float) -> float | None:
        edge_values = [
            float("nan"),
            float("inf"),
            float("-inf"),
            -1.0,
            0.0,
            0.5,
            0.9,
            1.0,
            15.0,
        ]
        return (
            rng.choice(edge_values)
            if rng.random() < 0.08
            else rng.choice([None, *typical_values])
        )

    bands = ["low", "mid", "mid_high", "high"] * 4 + [None, "High", ""]
    return [
        (
            scenario_id,
            rng.choice([None, "plan"]),
            rng.choice(bands),
            random_number(1000.0),
            random_number(0.05, 0.8),
            random_number(-0.05, 0.0, 0.05, 0.9),
            random_number(-3.0, -0.5),
            random_number(0.14, 0.35),
            random_number(0.0, 0.1, 0.25),
            random_number(-0.2, 0.0, 2.0),
            random_number(0.0, 0.2, 0.5),
        )
        for scenario_id in range(120)
    ]


def _generate_ledger_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_id(prefix: str, count: int) -> str | None:
        valid_id = f"{prefix}{rng.randrange(count)}"
        return (
            rng.choice([None, "", f" {valid_id}", valid_id.lower()])
            if rng.random() < 0.1
            else valid_id
        )

    def random_id_list(prefix: str, count: int) -> str | None:
        padding = ["", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
        length = rng.choice([0, 1, 1, 2, 9])
        padded_ids = [
            rng.choice(padding) + (random_id(prefix, count) or "") + rng.choice(padding)
            for _ in range(length)
        ]
        return (
            None
            if rng.random() < 0.2
            else rng.choice(";;;;;;\N{FULLWIDTH SEMICOLON}").join(padded_ids)
        )

    def random_text() -> str | None:
        return rng.choice(EDGE_CASE_STRINGS[:-1])

    def generate_rows(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rows[:2]

    urls = ["https://example.org/a"] * 6 + [
        " https://example.org/b ",
        None,
        "",
        "\N{IDEOGRAPHIC SPACE}\t",
    ]
    statuses = ["open", "open", "open", "Open", "settled", None]
    dates = [None, "", "2018-01-01", "2018-01-02"]
    return {
        "ledger_sources": generate_rows(
            70,
            lambda: (
                random_id("S", 60),
                random_text(),
                random_text(),
                "2018",
                rng.choice(urls),
                "press",
                random_text(),
            ),
        ),
        "ledger_claims": generate_rows(
            200,
            lambda: (
                random_id("C", 200),
                random_text(),
                "advice",
                random_id_list("S", 60),
                random_id_list("H", 8),
                random_text(),
                rng.choice(dates),
            ),
        ),
        "ledger_contradictions": generate_rows(
            120,
            lambda: (
                random_id("X", 150),
                random_text(),
                random_id("S", 60),
                random_id("S", 60),
                random_text(),
                rng.choice(statuses),
            ),
        ),
        "ledger_gaps": generate_rows(
            12,
            lambda: (
                random_id("G", 10),
                random_text(),
                "minor",
                random_text(),
                rng.choice(statuses[2:]),
            ),
        ),
        "ledger_assumptions": generate_rows(
            10,
            lambda: (
                f"H{rng.randrange(8)}",
                random_text(),
                rng.choice(["1.70", "007", None]),
                "minor",
                random_id("G", 12),
            ),
        ),
    }
