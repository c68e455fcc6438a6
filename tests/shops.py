"""Shop datasets for tests. All names, contact details and malformed records are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tallyhouse.labels import (
    CATEGORIES,
    PAYMENT_METHODS,
    STATUSES,
    SUB_CATEGORIES,
    TIERS,
)
from tallyhouse.sources.schemas import ORDERS, SCHEMAS
from tests.support import make_records, write_shop

SMALL_SHOP_AS_OF = date(2024, 1, 31)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "comma, inside",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines\n",
    "carriage\rreturn\r\n",
    "\r",
    "tab\t",
    "#hash",
    "null",
    "ゾル Ёж é 🛒🛒🛒🛒🛒🛒🛒🛒🛒🛒",
    "long, " * 1500,
]

# Maps each CSV backup record to whether it is a valid order. Most are intentionally malformed.
CSV_RECORDS = {
    '1,2,2022-01-31,Completed,"1 Road, Town",UPI,2022-02-05,False': True,
    '-007,,,,"say ""hi""",,,tRuE': True,
    '"3","","2024-02-29", Shipped ,back\\slash\\,"""",,"true"': True,
    '4,,,,"two\nlines",,,': True,
    '9223372036854775807,-9223372036854775808,0001-01-01,,"'
    + 'x""' * 20000
    + '",,,': True,
    "9223372036854775808,,,,,,,": False,
    ",2,,,,,,": False,
    '"",2,,,,,,': False,
    "+5,,,,,,,": False,
    " 5,,,,,,,": False,
    "5.0,,,,,,,": False,
    "٥,,,,,,,": False,
    "5,guest,,,,,,": False,
    "5,,2023-02-29,,,,,": False,
    "5,,2023-2-3,,,,,": False,
    "5,,,,,,31/01/2022,": False,
    "5,,,,,,,yes": False,
    "5,,,,,,,true\n": False,
    "5,,,,,,": False,
    "5,,,,,,,,": False,
    '5,,,,"cut off,,,': False,
    '5,,,,stray"quote,,,': False,
    '5,,,,"after"quote,,,': False,
    " ": False,
}


def write_small_shop(folder: Path) -> str:
    """Write six customers, four products and five orders, so results can be verified by hand."""
    return write_shop(
        folder,
        shop_customers=[dict(customer_id=customer_id) for customer_id in range(1, 7)],
        shop_products=make_records(
            "product_id price cost", (1, 100, 60), (2, 20, 16), (3, 50, 30), (4, 10, 5)
        ),
        shop_orders=make_records(
            "order_id customer_id order_date status payment_method",
            (101, 1, "2024-01-30", "Completed", "UPI"),
            (102, 1, "2024-01-01", "Cancelled", "COD"),
            (103, 2, "2024-01-30", "Shipped", "UPI"),
            (104, 3, "2024-01-15", "Completed", "Credit Card"),
            (105, 4, "2021-01-31", "Refunded", "COD"),
        ),
        shop_order_items=make_records(
            "order_item_id order_id product_id quantity unit_price discount_percent total_amount",
            (1, 101, 1, 2, 100, "0.10", 180),
            (2, 101, 2, 1, 20, "0.30", 14),
            (3, 102, 1, 1, 100, "0.00", 100),
            (4, 103, 2, 3, 20, "0.25", 45),
            (5, 105, 4, 1, 10, "1.00", 0),
        ),
    )


def write_edge_case_shop(folder: Path) -> str:
    """Write a dataset that meets only the minimum guarantees of the data contract.

    Any optional column may be null; IDs may be zero, negative, huge or orphaned; strings need
    escaping; and the data is skewed by a hot customer, product and order and large duplicate groups.
    """
    rng = random.Random(7)
    customer_ids = [0, -5, 2**63 - 1, *range(1, 400)]
    product_ids = [0, -3, 2**62, *range(1, 120)]

    def inject_nulls(row: dict, num_required: int = 1) -> dict:
        return {
            name: None if index >= num_required and rng.random() < 0.04 else value
            for index, (name, value) in enumerate(row.items())
        }

    def random_label(values) -> str:
        value = rng.choice(values)
        return rng.choice([value] * 30 + [value.upper(), value + " ", ""])

    def random_amount(low: int, high: int) -> Decimal:
        return Decimal(rng.randint(low * 100, high * 100)) / 100

    def random_date() -> date:
        return date(2022, 6, 1) + timedelta(rng.randrange(1340))

    def random_skewed_key(hot_key: int, keys) -> int:
        return rng.choice(
            [hot_key] * 10 + [rng.choice(keys)] * 19 + [900_000 + rng.randrange(3)]
        )

    def make_order_header() -> dict:
        order_date = random_date()
        return dict(
            customer_id=random_skewed_key(1, customer_ids[:300]),
            order_date=order_date,
            status=random_label(STATUSES),
            shipping_address=rng.choice(
                EDGE_CASE_STRINGS[:-1] * 20 + EDGE_CASE_STRINGS
            ),
            payment_method=random_label(PAYMENT_METHODS),
            delivery_date=order_date + timedelta(rng.randint(-1, 9)),
            is_gift=rng.random() < 0.1,
        )

    def make_customer(customer_id: int) -> dict:
        # The first sixty accounts form a chain, linked alternately by email and by phone.
        is_linked = 0 <= customer_id < 60
        emails = [
            f"own{customer_id}@shop.test",
            " OFFICE@shop.test",
            "É@x.test",
            "é@x.test",
            "junk",
        ]
        return dict(
            customer_id=customer_id,
            first_name=rng.choice(EDGE_CASE_STRINGS),
            last_name=rng.choice(EDGE_CASE_STRINGS),
            email=(
                f"Link{customer_id // 2}@shop.test" if is_linked else rng.choice(emails)
            ),
            phone=(
                f"+999 555-{(customer_id + 1) // 2:04}"
                if is_linked
                else rng.choice(EDGE_CASE_STRINGS)
            ),
            city=rng.choice(EDGE_CASE_STRINGS),
            state=random_label(["QA", "QB"]),
            zip_code="00123",
            signup_date=rng.choice([random_date()] * 20 + [date(1500, 3, 1)]),
            customer_segment=random_label(TIERS),
            is_active=rng.random() < 0.8,
        )

    def make_product(product_id: int) -> dict:
        return dict(
            product_id=product_id,
            product_name=rng.choice(EDGE_CASE_STRINGS),
            category=random_label([*CATEGORIES[:3], "🛒", "ｚ"]),
            sub_category=random_label(SUB_CATEGORIES),
            price=random_amount(5, 90),
            cost=random_amount(1, 60),
            stock_quantity=rng.choice([-4, 0, 17, 2**31 - 1]),
            supplier=random_label(["Big", "Big", "Small", f"Own {product_id}"]),
            rating=rng.choice([1.0, 3.3, 5.0, 0.5, float("nan"), float("inf")]),
            review_count=rng.choice([-1, 0, 3, 400]),
            created_at=random_date(),
        )

    def make_order_item(item_id: int, order_id: int) -> dict:
        quantity = rng.choice([1, 1, 2, 3, 0, -1])
        price = random_amount(5, 90)
        discount = Decimal(rng.choice([0, 5, 10, 11, 20, 25, 30, 31, 100, -5])) / 100
        total_amount = round(quantity * price * (1 - discount), 2) + rng.choice(
            [0, 0, 0, random_amount(-1, 1)]
        )
        return dict(
            order_item_id=item_id,
            order_id=order_id,
            product_id=random_skewed_key(1, product_ids[:110]),
            quantity=quantity,
            unit_price=price,
            discount_percent=discount,
            total_amount=total_amount,
        )

    def make_update(update_id: int) -> dict:
        # This range includes the daylight saving time gap in much of North America.
        changed_at = datetime(2026, 3, 5) + timedelta(minutes=30 * rng.randrange(300))
        delay = timedelta(seconds=rng.choice([1, 300, 300.000001, 4000, 400_000]))
        order_id = random_skewed_key(8, range(5400, 6600))
        row = dict(
            update_id=update_id,
            changed_at=changed_at,
            received_at=changed_at + delay,
            is_deleted=rng.random() < 0.1,
            order_id=order_id,
        )
        return inject_nulls(row | make_order_header(), num_required=5)

    def make_price_change(change_id: int) -> dict:
        row = dict(
            change_id=change_id,
            product_id=random_skewed_key(1, product_ids),
            effective_date=random_date(),
        )
        return inject_nulls(
            row | dict(price=rng.choice([10, 12]), cost=rng.choice([4, 5])),
            num_required=3,
        )

    def make_arrivals(key: str, count: int) -> list[dict]:
        timestamps = [
            datetime(2026, 1, 8) + timedelta(seconds=offset)
            for offset in (-9, -1, 0, 0, 1)
        ]
        ids = rng.sample(range(count), count * 9 // 10)
        return [
            inject_nulls({key: row_id, "received_at": rng.choice(timestamps)})
            for row_id in ids
        ]

    def add_duplicates(rows: list[dict], hot_row: dict) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 20) + [hot_row] * 3000
        return rng.sample(rows, len(rows))

    orders = [
        inject_nulls(dict(order_id=order_id, **make_order_header()))
        for order_id in range(6000)
    ]
    orders[5].update(customer_id=2, order_date=date(2024, 6, 1), status="Completed")
    item_order_ids = [
        order_id for order_id in range(6300) for _ in range(rng.randint(0, 4))
    ]
    item_order_ids += [7] * 3000 + [11] * 300 + [12] * 250 + [5]
    items = [
        inject_nulls(make_order_item(item_id, order_id), num_required=2)
        for item_id, order_id in enumerate(item_order_ids)
    ]
    for original_id in range(20, 60):
        for duplicate_id in (original_id + 10_000, original_id + 20_000):
            orders.append(orders[original_id] | dict(order_id=duplicate_id))
            for row in [row for row in items[:400] if row["order_id"] == original_id]:
                items.append(
                    row | dict(order_item_id=len(items), order_id=duplicate_id)
                )
    updates = [make_update(update_id) for update_id in range(6000)]
    updates[0].update(is_deleted=False, status="Processing")
    changes = [make_price_change(change_id) for change_id in range(3000)]
    csv_records = [",".join(SCHEMAS[ORDERS].names), "", *CSV_RECORDS, *CSV_RECORDS]
    return write_shop(
        folder,
        shop_customers=[
            inject_nulls(make_customer(customer_id)) for customer_id in customer_ids
        ],
        shop_products=[
            inject_nulls(make_product(product_id)) for product_id in product_ids
        ],
        shop_orders=add_duplicates(orders, orders[5]),
        shop_order_items=add_duplicates(items, items[100]),
        order_updates=add_duplicates(updates, updates[0]),
        price_changes=add_duplicates(changes, changes[0]),
        order_csv_records=[
            dict(record_id=record_id, file_name="orders.csv", record_text=text)
            for record_id, text in enumerate(csv_records)
        ],
        order_arrivals=make_arrivals("order_id", 6400),
        line_arrivals=make_arrivals("order_item_id", len(items) + 50),
    )


def write_sized_shop(folder: Path, size: int = 2000) -> str:
    """Write one customer, product, order, order item and update for each ID below ``size``."""
    ids, start = range(size), datetime(2026, 1, 1)
    return write_shop(
        folder,
        shop_customers=[dict(customer_id=n) for n in ids],
        shop_products=[dict(product_id=n, cost=1) for n in ids],
        shop_orders=[
            dict(order_id=n, customer_id=n, order_date="2025-01-01") for n in ids
        ],
        shop_order_items=[
            dict(order_item_id=n, order_id=n, product_id=n, quantity=1, total_amount=5)
            for n in ids
        ],
        order_updates=make_records(
            "update_id order_id changed_at is_deleted status",
            *((n, n, start + timedelta(hours=n), False, "Processing") for n in ids),
        ),
    )
