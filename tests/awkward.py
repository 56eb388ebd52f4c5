"""Synthetic data for a small cafe chain, covering the edge cases the input schemas allow.

Values are sampled from short lists, so ties, duplicates, boundary values and nulls coincide far
more often than in real data. The corrupted text and malformed JSON are intentional.
"""

import datetime
import json
import random

from tests.building import at

SEAT_VALUES = [
    *(
        "0-10",
        "0 - 10",
        "9-10",
        "10",
        "20-30",
        "40-41",
        "41",
        "50+",
        "100+",
        "60 +",
        "30\t- 60",
    ),
    *(
        "20-30 ",
        " 20-30",
        "many",
        "8 stools",
        "15–25",
        "0",
        "1-2-3",
        "5-",
        "50+\n",
        "",
        None,
    ),
    *("2147483647", "2147483648", "7-99999999999"),
]
FLAG_VALUES = [
    "1",
    "1",
    "1",
    "0",
    "True",
    "FALSE",
    " yes ",
    "\tN",
    "t",
    "2",
    "?",
    "on",
    None,
]
PRICES = [
    *(
        "7.5",
        "7.50",
        "9.99",
        "10",
        "20",
        "20.01",
        "1.005",
        " 4.2 ",
        "1e1",
        ".5",
        "+3",
        "12.",
    ),
    *("0", "-2", "6,5", "n/a", "NaN", "1d", None),
]
COSTS = ["1", "2.5", "2.50", "0", "0.125", "25", "n/a", None]
PRODUCTS = [
    *(
        "Latte",
        "latte ",
        " LATTE",
        "Latte\t",
        "Mocha",
        "Açaí",
        "Açaí",
        'Pão, "quente"',
    ),
    *("Tea", "Scone", "Zest", "Éclair", "🍩", "  ", None),
]
CATEGORIES = ["coffee", "coffee ", "Coffee", "\tcoffee", "food", "tea", " ", None]
METHODS = ["cash", "cash", "credit", " Credit", "CREDIT  ", "credit\t", "", None]
AMOUNTS = [
    4.5,
    4.5,
    4.500000000000001,
    4.504,
    9.0,
    1.005,
    12.1,
    0.001,
    0.0,
    -0.125,
    250.0,
    None,
]
UNIT_PRICES = [7.5, 7.506, 7.504, 10.0, 1.005, 0.125, 4.5, 0.0, -1.0, None]
QUANTITIES = [1, 1, 1, 2, 3, 0, -1, None]
INVALID_TIMESTAMPS = [
    *(
        "01/02/2024 10:00",
        "2024-02-30",
        "2024-01-01 24:00",
        "2024-01-01 10",
        "2024",
        "2024-1-1",
    ),
    *("2024-01-01 10:00 UTC", "2024-01-01Z", "now", "", None),
]
MALFORMED_JSON_DOCUMENTS = [
    *(
        "",
        " ",
        "{}",
        "[]",
        "null",
        "7",
        '"sale"',
        "<html></html>",
        '{"order": {"id": 1',
        "[{",
    ),
    *(
        '{"order": {"id": 1}} x',
        '{"order": {"id": 1}}{}',
        "{'order': {}}",
        '[{"id": 1}]]',
        "1, 2",
    ),
    *(
        '{"Order": {"id": 1}}',
        '{"order": [], "items": {"id": 1}}',
        '{"order": {}, "items": [{}]}',
    ),
]
MISTYPED_VALUES = ["7", "two", 1.5, 2.0, True, None, [1], {"id": 1}, 2**70, 3]
GAP_SECONDS = [0, 0, 0, 1, 60, 119, 120, 121, 900, 3599, 3600, 3601, 7200]
EXPORT_TIMES = [
    "2023-04-01 03:00",
    "2023-04-15 00:00",
    "2023-09-01 03:00",
    "2024-04-01 00:00",
]


class _CafeDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 20) + [rows[0]] * 30
        self.random.shuffle(rows)
        return rows

    def cafe_id(self) -> int | None:
        return self.pick([1, 1, 1, 1, 2, 2, 3, 99, None, self.random.randint(1, 30)])

    def cafe(self, number: int) -> dict:
        amenities = ("has_sockets", "has_toilet", "has_wifi", "can_take_calls")
        return {
            "_c0": str(number - 1),
            "id": number,
            "name": self.pick(
                [f"Café {number // 2}", f" CAFÉ {number // 2} ", "\tKiosk", " ", None]
            ),
            "map_url": self.pick(
                [f"https://maps.example/{(number + 1) // 2}"] * 4 + ["  ", None]
            ),
            "img_url": self.pick(["https://img.example/a,b", None]),
            "location": self.pick(["North", "North", " north ", "South ", None]),
            "seats": SEAT_VALUES[number % len(SEAT_VALUES)],
            **{name: self.pick(FLAG_VALUES) for name in amenities},
        }

    def menu_item(self, number: int) -> dict:
        return {
            "id": number,
            "establishment_id": self.pick([*range(1, 9), 99, None]),
            "name": self.pick(PRODUCTS),
            "category": self.pick(CATEGORIES),
            "price": self.pick(PRICES),
            "cost": self.pick(COSTS),
            "created_at": self.pick(["2023-01-01", "soon", None]),
            **{
                name: self.pick(FLAG_VALUES)
                for name in ("is_available", "is_vegan", "is_gluten_free")
            },
        }

    def menu(self) -> list[dict]:
        """Generate random menus, plus some that are identical or differ by only a few products."""
        items = [self.menu_item(item_id) for item_id in range(1, 81)]
        for cafe_id, menu_size in [
            (31, 4),
            (32, 5),
            (33, 5),
            (34, 5),
            (35, 6),
            (36, 7),
        ]:
            for name in ["Latte", "Tea", "Scone", "Zest", "Mocha", "Bun", "Pie"][
                :menu_size
            ]:
                items.append(
                    self.menu_item(len(items) + 1)
                    | {"establishment_id": cafe_id, "name": name}
                )
        return items

    def exports(self, menu: list[dict]) -> list[dict]:
        return [
            item
            | {"exported_at": at(export_time)}
            | (self.menu_item(item["id"]) if self.chance(0.3) else {})
            for export_time in EXPORT_TIMES
            for item in [*menu[5:], self.menu_item(500)]
            if self.chance(0.8)
        ]

    def time_text(self, time: datetime.datetime) -> str | None:
        if self.chance(0.04):
            return self.pick(INVALID_TIMESTAMPS)
        local_time = time + datetime.timedelta(hours=5, minutes=30)
        return self.pick(
            [
                *[f"{time:%Y-%m-%d %H:%M}", f"{time:%Y-%m-%d %H:%M:%S}"] * 3,
                f"{time:%Y-%m-%dT%H:%M}Z",
                f" {time:%Y-%m-%dT%H:%M:%S}.25\t",
                f"{local_time:%Y-%m-%d %H:%M}+05:30",
                f"{time - datetime.timedelta(hours=3):%Y-%m-%dT%H:%M:%S}.1234567-03:00",
                f"{time:%Y-%m-%d}",
            ]
        )

    def order(self, number: int, time: datetime.datetime) -> dict:
        return {
            "id": number,
            "establishment_id": self.cafe_id(),
            "created_at": self.time_text(time),
            "payment_method": self.pick(METHODS),
            "total_amount": self.pick(AMOUNTS),
        }

    def orders(self) -> list[dict]:
        rows, order_id = [], -70
        days = [*range(0, 75), *range(340, 460, 2)]
        for day in days:
            time = at("2023-03-01") + datetime.timedelta(
                day, hours=self.pick([0, 5, 11, 18, 22, 23])
            )
            for _ in range(self.pick([3, 8, 25])):
                order_id += self.pick([1] * 30 + [2, 3, 64, 2**21])
                time += datetime.timedelta(seconds=self.pick(GAP_SECONDS))
                rows.append(self.order(order_id, time))
        burst_fields = {
            "establishment_id": 1,
            "payment_method": "cash",
            "total_amount": 3.0,
        }
        burst = [
            {"id": 2**40 + 7 * n, "created_at": "2024-03-10 06:59", **burst_fields}
            for n in range(400)
        ]
        return (
            rows
            + burst
            + [{"id": 5 * 2**40, "created_at": "2024-03-10 07:01", **burst_fields}]
        )

    def line(self, number: int, order_id: int | None) -> dict:
        return {
            "id": number,
            "order_id": order_id,
            "menu_item_id": self.pick(
                [1, 1, 7, 999, None, *[self.random.randint(1, 80)] * 5]
            ),
            "quantity": self.pick(QUANTITIES),
            "unit_price": self.pick(UNIT_PRICES),
        }

    def lines(self, orders: list[dict]) -> list[dict]:
        order_ids = [order["id"] for order in orders]
        parent_ids = [
            order_id
            for order_id in order_ids
            for _ in range(self.pick([0, 1, 1, 2, 4]))
        ]
        parent_ids += [order_id for order_id in order_ids[:25] for _ in range(60)]
        parent_ids += (
            [None] * 20 + [order_id + 1 for order_id in order_ids[::7]] + [-500, 2**50]
        )
        return [
            self.line(line_id, order_id) for line_id, order_id in enumerate(parent_ids)
        ]

    def spoiled(self, fields: dict) -> dict:
        fields = dict(fields)
        if self.chance(0.1):
            name = self.pick(
                [name for name in fields if name not in ("total_amount", "unit_price")]
            )
            fields[name] = self.pick(MISTYPED_VALUES)
        if self.chance(0.05):
            fields[self.pick(["total_amount", "unit_price"])] = self.pick(
                ["9.5", False, {}, 3]
            )
        if self.chance(0.05):
            del fields[self.pick(list(fields))]
        if self.chance(0.05):
            fields[self.pick(["ID", "note", "a.b"])] = self.pick(MISTYPED_VALUES)
        return fields

    def items(self, order_id: int) -> list:
        count = self.pick([0, 1, 2, 3])
        items = [
            self.spoiled(self.line(self.random.randint(1, 50), order_id))
            for _ in range(count)
        ]
        if self.chance(0.1):
            items.insert(0, self.pick([None, 3, "x", [{"id": 1}], '{"id": 1}']))
        return items

    def responses(self, historical_orders: list[dict]) -> list[dict]:
        rows = []
        sent_orders = historical_orders[-450:-380]
        time = at("2024-07-01 21:00")
        fetch_ids = self.random.sample(range(10_000), 900)
        for fetch_id in fetch_ids:
            time += datetime.timedelta(
                seconds=self.pick([0, 0, 0.5, 60, 300, 900, 900])
            )
            delay = self.pick([0, 30, -60, 3600, 3601, 86_400, 86_460, 400_000])
            order = self.order(
                10**13 + fetch_id, time - datetime.timedelta(seconds=delay)
            )
            if self.chance(0.3):
                order = self.pick(sent_orders) | self.pick(
                    [{}, {}, {"establishment_id": self.cafe_id()}]
                )
            elif self.chance(0.1):
                order["id"] = self.pick(sent_orders)["id"]
            sent_orders.append(order)
            sale = {"items": self.items(order["id"]), "order": self.spoiled(order)}
            if self.chance(0.08):
                sale[self.pick(list(sale))] = None
            body = json.dumps(sale, indent=self.pick([None, 2]))
            is_flaky = self.chance(0.3)
            rows.append(
                {
                    "fetch_id": fetch_id,
                    "url": f"https://till-{'x' if is_flaky else self.pick('aaA')}.example/sale",
                    "fetched_at": time,
                    "status_code": self.pick(
                        [None, 400, 503, 200] if is_flaky else [200] * 8 + [399, 404]
                    ),
                    "body": (
                        self.pick([*MALFORMED_JSON_DOCUMENTS, None])
                        if self.chance(0.1)
                        else body
                    ),
                }
            )
        return rows

    def landed_files(self) -> list[dict]:
        rows, time = [], at("2024-07-01 20:00")
        for run_id in range(200):
            time += datetime.timedelta(seconds=self.pick([0, 600, 3600]))
            order = self.order(self.random.randint(1, 120), time)
            lag = self.pick([0, 5, 3600, 3600.001, -3600, -3601, 90_000])
            files = [
                ("orders_data.json", time, self.spoiled(order)),
                (
                    "orders_items_data.json",
                    time + datetime.timedelta(seconds=lag),
                    self.items(1),
                ),
                ("notes.json", time, order),
            ]
            rows += [
                {
                    "run_id": run_id,
                    "file_name": name,
                    "landed_at": landed_at,
                    "content": (
                        self.pick(MALFORMED_JSON_DOCUMENTS)
                        if self.chance(0.12)
                        else json.dumps(payload, indent=2)
                    ),
                }
                for name, landed_at, payload in files
                if self.chance(0.9)
            ]
        file_ids = self.random.sample(range(10_000), len(rows))
        return [row | {"file_id": file_id} for row, file_id in zip(rows, file_ids)]


CSV_FILES = [
    (
        "a",
        "cafes.csv",
        ',id,name,seats\n0,1," Bean, ""The"" ",10\n\n1,2,,\n1,2,,\n2\n3,4,x,5,surplus',
    ),
    (
        "b",
        "cafes.csv",
        'seats,Name,name,id,folder\r\n" ",N,"",3000000000,f\r\n\r\n \r\n',
    ),
    ("c", "cafes.csv", ",id,name\n"),
    (
        "a",
        "menu_items.csv",
        "id,price,cost,is_vegan,created_at,a.b\n1,1.5,1,True,2024-01-01,\n",
    ),
    (
        "b",
        "menu_items.csv",
        'cost,id,price,is_vegan,created_at\n 2,-2,"3",fALSE,2024-02-29\n',
    ),
    (
        "a",
        "sales_orders.csv",
        "id,created_at,day\n1,2024-01-01,2024-02-30\n2,2024-01-01T10:00+02:00",
    ),
    ("b", "sales_orders.csv", f"id,total_amount\n{2**63},1e3\n"),
    ("c", "sales_orders.csv", ""),
    ("d", "Cafes.csv", "id\n1\n"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _CafeDataGenerator(seed)
    menu = generator.menu()
    orders = generator.orders()
    return {
        "cafes": [generator.cafe(cafe_id) for cafe_id in range(1, 51)],
        "menu_items": menu,
        "menu_exports": generator.with_copies(generator.exports(menu)),
        "sales_orders": generator.with_copies(orders),
        "sales_orders_items": generator.with_copies(generator.lines(orders)),
        "api_responses": generator.responses(orders),
        "landed_files": generator.landed_files(),
        "csv_files": [
            {
                "file_id": file_id,
                "folder": folder,
                "file_name": name,
                "content": content,
            }
            for file_id, (folder, name, content) in enumerate(CSV_FILES)
        ],
    }
