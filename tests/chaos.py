"""Random feeds with frequent collisions on a small set of ids. All values, including dirty ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.functions.parsing import as_date, as_id, as_money, as_quantity, as_time
from martwright.retail.feeds import FEEDS, Feed

YEAR_START = datetime(2025, 1, 1, tzinfo=UTC)

ROWS = {"products": 40, "sellers": 15}
DISTINCT_IDS = {"customer_id": 25, "product_id": 20, "seller_id": 12, "order_id": 120}
DIRTY_VALUES = [None, "", "  ", "n/a", "-1", "0", "1\t"]

CHOICES = {
    "city": ["ash", "ASH ", "elm-on-sea", None],
    "customer_status": ["active"] * 6 + ["Closed"],
    "email": ["ana@mail.example", " Bo@Mail.Example", "nobody"],
    "payment_status": ["SUCCESS", "failed", "PENDING", None],
    "shipment_status": ["SHIPPED", "in_transit", "DELIVERED", None],
    "return_status": ["REQUESTED", "COMPLETED", " cancelled", None],
    "category": ["Lamps", "lamps", None],
    "currency": ["eur", "", None],
    "quantity": ["1", "2", "0.00001", "1.00005"],
}


def _text(
    rng: random.Random, feed: Feed, field: str, ingested_at: datetime, id_step: int
) -> str | None:
    parser = feed.fields[field]
    if rng.random() < 0.02:
        return rng.choice(DIRTY_VALUES)
    if field in CHOICES:
        return rng.choice(CHOICES[field])
    if parser is as_id:
        return rng.choice(["", "", "", " 00", "+"]) + str(
            id_step * rng.randrange(DISTINCT_IDS.get(field, 200))
        )
    if parser is as_money:
        return rng.choice(["10", "0.005", "19.99", "-0.0"])
    if parser is as_quantity:
        return rng.choice(["0.5", "0.50000001", "1", ".33333", "0.00001"])
    if parser in (as_date, as_time):
        offset_days = 30 if field in ("delivered_at", "completed_at") else 0
        return (
            (ingested_at + timedelta(offset_days - int(rng.expovariate(1 / 25))))
            .date()
            .isoformat()
        )
    return "same"


def write_feeds(folder: Path, seed: int, days: int = 364, id_step: int = 1) -> None:
    """Write all eight feeds. Ingestion dates only roughly follow raw id order, and the first raw ids are negative."""
    rng = random.Random(seed)
    for feed in FEEDS:
        count = ROWS.get(feed.name, 500)
        ingestion_times = [
            YEAR_START + timedelta((days - 4) * i // count + rng.randrange(5))
            for i in range(count)
        ]
        raw_columns = {
            name: [_text(rng, feed, name, ts, id_step) for ts in ingestion_times]
            for name in feed.fields
        }
        table = {
            "raw_record_id": range(-30, 3 * count - 30, 3),
            **raw_columns,
            "source_system": rng.choices(["shop", "app"], k=count),
            "batch_id": [ts.date().isoformat() for ts in ingestion_times],
            "ingested_at": ingestion_times,
        }
        pq.write_table(pa.table(table), folder / f"{feed.raw}.parquet")
