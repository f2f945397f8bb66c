"""Generate a small, complete synthetic test dataset with a high rate of edge cases.

The data is skewed: one customer, order, product and email each account for at least a third of the related rows.
Timestamps are sampled around a few boundary values, so they tie and fall on both sides of cutoffs. Feeds sample
IDs from small pools to cause chains of key conflicts, and some of their JSON is deliberately malformed.
"""

import json
from datetime import timedelta
from random import Random

from ordermill import schema
from ordermill.functions.times import utc
from ordermill.plans.queries import LOOKUP_PRODUCT_NAME
from ordermill.presets import WALK_IN_EMAIL
from ordermill.schema import FieldType
from ordermill.sources.tables import table_path
from tests.support import customer, line, order, payment, product, write_records

BOUNDARY_TIMESTAMPS = [
    *[
        "2023-06-01",
        "2024-01-31 23:30",
        "2024-02-29 12:00",
        "2024-11-01 05:00",
        "2025-01-01",
        "2025-01-01 06:00",
    ],
    *[
        "2025-04-30 12:00",
        "2025-08-02 12:00",
        "2025-09-01",
        "2025-10-01",
        "2025-10-31",
        "2025-10-31 12:00",
    ],
]
TIMESTAMP_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, -1e-6, 1e-6, 600, 600.000001, 1200, 1800, 3600.000001)
]
DELAYS = [timedelta(hours=h) for h in (0, 0, 1, -24, 168, 30, 500, -900, 2000)]
TEXTS = [
    *[
        None,
        None,
        "",
        " ",
        "\t",
        "NULL",
        "\\N",
        " Gold",
        "gold ",
        "GOLD",
        "é",
        "e\u0301",
        "😀",
        "a,b",
        "#1",
    ],
    *[
        'say "hi"',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "cr\r",
        "Livraison à l'atelier",
        "x" * 5000,
    ],
]
STATUSES = [
    "PENDING",
    "PENDING",
    "IN_PRODUCTION",
    "SHIPPED",
    "SHIPPED",
    "CANCELLED",
    "pending",
    "PENDING ",
    "",
]
PHONES = [
    None,
    "",
    "n/a",
    "000-0000-000",
    "555-0100",
    "(555) 0100",
    "555 01 01",
    "5550101",
    "٥٥٥٠١٠١",
    "12345",
]
PRICES = ["0.00", "0.01", "3.33", "10.00", "10.00", "99999999.99"]
AMOUNTS = ["10.00", "3.33", "0.01", "99999999.99"]
PAYMENT_METHODS = ["card", "Card ", "CARD", "cash", "", "ALL"]
CUSTOMER_NAMES = [
    "Marguerite Vandersloot",
    " marguerite vandersloot",
    "Marguerite Vandersloo",
    "Al",
    "",
    "😀😀😀",
]
VALID_SPECS = [
    *[
        None,
        "{}",
        "[]",
        "null",
        "7",
        '"event_type"',
        '[{"event_type":"pet"}]',
        '{"event_type":7}',
    ],
    *[
        '{"event_type":" Wedding "}',
        '{"event_type":"pet","a.b":[1],"rush":true}',
        '{"event_type":""}',
    ],
    *[
        '{"Event_type":"x","n":1e2,"finish":null}',
        '{"size":{"event_type":"x"},"n":"1"}',
    ],
]
FEED_SPECS = [
    *VALID_SPECS,
    "",
    "{bad",
    "{} x",
    "{}{}",
    "1,2",
    "{'a':1}",
    '{"a":1,}',
    "NaN",
    '{"a":1,"a":2.50}',
]
MONEY_STRINGS = [
    None,
    "5",
    "5",
    "1.005",
    "0.004",
    "0.005",
    " 7.10 ",
    "+3",
    ".5",
    "2.",
    "1e2",
    "-1",
    "",
    "1,5",
    "$1",
]
MONEY_STRINGS += ["99999999.994", "99999999.995"]

# Valid JSON literals for each field type, followed by edge cases that may be invalid.
VALID_JSON_VALUES = {
    FieldType.TEXT: ['"text"', '""', "12.50", "true", '"a\\"1\\" 2"'],
    FieldType.JSON: ["{}", '{"w":1.50,"t":"9 lives"}', "[1e2]", '"note"', "null"],
    FieldType.MONEY: ['"4.50"', "1.005", "2E1", '" 3 "'],
    FieldType.INT: ["1", '"2"', '"+3"', "2147483647"],
    FieldType.BOOLEAN: ["true", "false", '"true"'],
    FieldType.TIMESTAMP: [
        '"2024-02-29T23:59:59.999999+05:30"',
        '"2025-01-01T00:00:00Z"',
    ],
}
EDGE_CASE_JSON_VALUES = [
    "null",
    "0",
    "-1",
    "1.0",
    "-0.004",
    "0.00499999999999999999",
    "2147483648",
    '"TRUE"',
    '" 1"',
    '""',
]
EDGE_CASE_JSON_VALUES += [
    '"2025-02-29T00:00:00Z"',
    '"2025-01-01"',
    '"2025-01-01T24:00:00Z"',
    "[]",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"x"',
    "{",
    '{"name":"a"} x',
    '{"name":"a"},"b":1',
    "{1:2}",
]


def write_edge_case_tables(output_dir, seed=7):
    for table, records in EdgeCaseDataGenerator(seed).tables().items():
        write_records(table_path(output_dir, table), table, records)


class EdgeCaseDataGenerator:
    def __init__(self, seed):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.emails = [WALK_IN_EMAIL, "", " ", "A@post.example", " a@post.example"]
        self.emails += [f"u{n}@post.example" for n in range(55)]
        self.names = [
            "Tag",
            "tag",
            "Tag ",
            "Étui",
            "😀 Mug",
            "\uff21 Sign",
            LOOKUP_PRODUCT_NAME,
        ]
        self.names += [f"Board {n}" for n in range(1, 14)]
        self.ids = {
            "customer_id": [f"c{n:02}" for n in range(60)],
            "product_id": [f"p{n:02}" for n in range(70)],
            "order_id": [f"o{n:03}" for n in range(260)],
            "order_item_id": [f"l{n:03}" for n in range(570, 660)],
            "payment_id": [f"y{n:03}" for n in range(270, 360)],
        }

    def hot(self, values):
        """Sample with skew: return the first value about 40% of the time, otherwise a uniformly random one."""
        return values[0] if self.random.random() < 0.4 else self.pick(values)

    def moment(self):
        return utc(self.pick(BOUNDARY_TIMESTAMPS)) + self.pick(TIMESTAMP_OFFSETS)

    def tables(self):
        return {**self.stored_tables(), **self.feeds()}

    def stored_tables(self):
        order_dates = {
            order_id: self.moment() for order_id in self.ids["order_id"][:200]
        }
        return {
            schema.CUSTOMERS: list(
                map(self.customer, self.ids["customer_id"][:40], self.emails)
            ),
            schema.PRODUCTS: list(map(self.product, self.ids["product_id"][:50])),
            schema.ORDERS: list(map(self.order, order_dates, order_dates.values())),
            schema.LINES: list(map(self.line, range(600))),
            schema.PAYMENTS: [
                self.payment(number, order_dates) for number in range(300)
            ],
        }

    def customer(self, customer_id, email):
        return customer(
            customer_id,
            self.hot(CUSTOMER_NAMES),
            email,
            self.hot(PHONES),
            self.moment(),
        )

    def product(self, product_id):
        name = self.pick(self.names[:14])
        material = self.hot(["oak", " Oak", "slate"])
        row = product(
            product_id, name, self.pick(PRICES), material, self.pick([True, False])
        )
        return row | {"created_at": self.moment() - timedelta(days=900)}

    def order(self, order_id, order_date):
        status = "PENDING" if order_id == "o000" else self.pick(STATUSES)
        return order(
            order_id,
            self.hot(self.ids["customer_id"][:30]),
            order_date,
            status,
            self.pick(TEXTS),
        )

    def line(self, number):
        """Generate a line item for the skewed order, a regular order, or one of many similar single-line orders."""
        pick = self.pick
        line_id = f"l{number:03}"
        product_ids = self.ids["product_id"]
        if number < 220:
            return line(
                line_id,
                "o000",
                self.hot(product_ids[:40]),
                pick([1, 2**31 - 1]),
                pick(PRICES),
                **self.looks(),
            )
        if number < 540:
            order_id = pick(self.ids["order_id"][:120])
            return line(
                line_id,
                order_id,
                self.hot(product_ids[:12]),
                pick([1, 3]),
                pick(PRICES[:5]),
                **self.looks(),
            )
        return line(
            line_id,
            f"o{number - 420}",
            "p00",
            1,
            pick(PRICES),
            custom_text=pick([None, ""]),
        )

    def payment(self, number, order_dates):
        order_id = self.hot(list(order_dates))
        paid_at = (
            order_dates[order_id] + self.pick(DELAYS) + self.pick(TIMESTAMP_OFFSETS)
        )
        return payment(
            f"y{number:03}",
            order_id,
            self.hot(AMOUNTS),
            paid_at,
            self.hot(PAYMENT_METHODS),
        )

    def looks(self, specs=VALID_SPECS):
        text_fields = {
            column: self.hot(TEXTS) for column in ("custom_text", "font", "color")
        }
        return {**text_fields, "specs": self.pick(specs)}

    def feeds(self):
        pick, pick_skewed = self.pick, self.hot
        emails = [*self.emails, None]
        order_ids = [*self.ids["order_id"], None]
        new_order_ids = [None, *order_ids[190:230]]
        request_factories = {
            schema.CUSTOMER_REQUESTS: lambda: dict(
                name=pick_skewed(TEXTS[::-1]),
                email=pick_skewed(emails),
                phone=pick_skewed(PHONES),
            ),
            schema.ORDER_REQUESTS: lambda: dict(
                kind=pick(["new", "new", "append", "NEW", None]),
                order_id=pick_skewed(new_order_ids),
                email=pick_skewed(emails),
                product_name=pick_skewed([*self.names, None]),
                quantity=pick_skewed([2, 1, 0, -1, None, 2**31 - 1]),
                **self.looks(FEED_SPECS),
            ),
            schema.STATUS_REQUESTS: lambda: dict(
                order_id=pick_skewed(order_ids), new_status=pick([*STATUSES, None])
            ),
            schema.PAYMENT_REQUESTS: lambda: dict(
                kind=pick(["order", "order", "latest", "refund", None]),
                order_id=pick_skewed(order_ids),
                email=pick_skewed(emails),
                amount=pick(MONEY_STRINGS),
                method=pick([None, "", "cash"]),
                paid_at=pick([None, self.moment(), utc("2021-03-04")]),
            ),
            schema.DELETE_REQUESTS: self.delete_request,
            schema.INSERT_REQUESTS: self.insert_request,
            schema.IMPORT_RECORDS: self.import_record,
        }
        return {
            table: self.delivered(factory)
            for table, factory in request_factories.items()
        }

    def delivered(self, request_factory, count=400):
        """Generate requests with sequence gaps, clock skew, duplicates and out-of-order delivery."""
        timestamps = [
            utc(self.pick(["2025-10-31 23:30", "2025-11-01 01:00"]))
            + self.pick(TIMESTAMP_OFFSETS)
            for _ in range(count)
        ]
        requests = [
            {"seq": 2**33 + 7 * n, "requested_at": ts, **request_factory()}
            for n, ts in enumerate(timestamps)
        ]
        requests += self.random.choices(requests, k=count // 4)
        self.random.shuffle(requests)
        return requests

    def delete_request(self):
        targets_by_kind = {
            "customer": self.ids["customer_id"][::2],
            "order": self.ids["order_id"],
            "product": self.ids["product_id"],
            "product_name": self.names,
            None: self.ids["order_id"],
        }
        kind = self.pick(list(targets_by_kind))
        return dict(kind=kind, target=self.hot([*targets_by_kind[kind], None]))

    def insert_request(self):
        table = self.pick(schema.TABLES)
        table_name = (
            table.name
            if self.random.random() < 0.95
            else self.pick([None, table.name.upper()])
        )
        body = self.body({field.name: field.kind for field in table.fields})
        return dict(
            statement_id=self.random.randrange(150), table_name=table_name, body=body
        )

    def import_record(self):
        def generate_json_array(kinds):
            if self.random.random() < 0.1:
                return self.pick(["null", "{}", "[1]", "[null]", "[[]]", "3", '"[]"'])
            return (
                "["
                + ",".join(self.members(kinds) for _ in range(self.random.randrange(3)))
                + "]"
            )

        line_types = {
            "product_name": FieldType.TEXT,
            "quantity": FieldType.INT,
            "font": FieldType.TEXT,
            "specs": FieldType.JSON,
        }
        payment_types = {
            "amount": FieldType.MONEY,
            "method": FieldType.TEXT,
            "paid_at": FieldType.TIMESTAMP,
        }
        record_type = self.pick(["customer", "product", "sale", "sale", "sale", "Sale"])
        table = {"customer": schema.CUSTOMERS, "product": schema.PRODUCTS}.get(
            record_type, schema.ORDERS
        )
        field_types = {
            "email": FieldType.TEXT,
            **{field.name: field.kind for field in table.fields},
        }
        return dict(
            body=self.body(
                field_types,
                type=f'"{record_type}"',
                lines=generate_json_array(line_types),
                payments=generate_json_array(payment_types),
            )
        )

    def body(self, kinds, **fixed_fields):
        return (
            self.pick(MALFORMED_BODIES)
            if self.random.random() < 0.06
            else self.members(kinds, **fixed_fields)
        )

    def members(self, kinds, **fixed_fields):
        """Generate a JSON object with occasional missing or duplicate keys."""
        repeat_counts = [1] * 18 + [0, 2]
        pairs = [
            (name, self.value(name, field_type))
            for name, field_type in kinds.items()
            for _ in range(self.pick(repeat_counts))
        ]
        return (
            "{"
            + ", ".join(
                f'"{name}": {value}' for name, value in [*fixed_fields.items(), *pairs]
            )
            + "}"
        )

    def value(self, name, field_type):
        value_pools = {
            **self.ids,
            "email": self.emails[30:],
            "name": self.names,
            "product_name": self.names,
        }
        if self.random.random() < 0.06:
            return self.pick(EDGE_CASE_JSON_VALUES)
        if name in value_pools:
            return json.dumps(
                self.pick(value_pools[name][len(value_pools[name]) // 3 :])
            )
        return self.pick(VALID_JSON_VALUES[field_type])
