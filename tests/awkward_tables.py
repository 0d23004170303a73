"""Generate small, randomized edge-case tables that satisfy only the guaranteed key constraints.

All names, addresses and phone numbers are synthetic, and some are intentionally malformed.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from staffloom.sources.schemas import COLUMNS

NAMES = [
    "Ada",
    "ada ",
    "Émile",
    "Zoë",
    'Q"uote',
    "Back\\slash",
    "李",
    "𝒳avier",
    "Tab\tbed",
    "",
    "N" * 50,
]
STATUSES = [
    *["active"] * 8,
    "ACTIVE",
    "Active  ",
    " active",
    "actíve",
    "active\t",
    "pending",
    "",
    None,
]
INACTIVE_STATUSES = ["inactive", "inactive", "Inactive "]
SALARIES = [
    None,
    0,
    -1250,
    50000,
    50000,
    50000,
    "54999.50",
    70000,
    90000,
    200000,
    "0.01",
    "-0.01",
    "7000000.05",
]
DEPARTMENTS = [
    "Field Service",
    "TREASURY ",
    "field service  ",
    "Talent",
    "Logistics",
    " Talent",
    "Ärger",
    "ärger",
]
PHONE_ENTRIES = [
    "mobile:+99901",
    " Work : +99902 ",
    "home:+99901",
    "WORK:1:2",
    "fax:+99903",
    "home:",
    "home:" + "9" * 16,
    "mobile",
    ":5",
    " ",
    "",
]
HIRE_DATES = [
    *["2025-03-01", "DEFAULT", None] * 12,
    "2025-02-30",
    "2025-3-1",
    "",
    "2025-03-01\n",
    "default",
]
GRADES = [
    ("A", 0, 54999, "Low"),
    ("B", 55000, 90000, None),
    ("C", 85000, 250000, "Overlapping"),
    ("D", None, 10, "No lower bound"),
    ("E", 9, 1, "Backwards"),
    ("F", -99999999, -1, "Negative"),
    ("G", "0.01", "0.01", "One cent"),
    ("ALL", 99999990, "99999999.99", "Named like a subtotal"),
]
START = datetime(2025, 1, 1)


def _to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(value)


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.dept_ids = [0, 1, 2, 3, 5, 8, -4, 2**40, *range(20, 28)]
        self.emp_ids = [
            *self.random.sample(range(-40, 400), 297),
            2**33,
            2**33 + 1,
            2**40 + 31,
        ]
        self.project_ids = self.random.sample(range(1, 90), 60)

    def maybe(self, value, probability: float = 0.85):
        return value if self.random.random() < probability else None

    def day(self, range_days: int = 1500) -> date:
        return date(2021, 6, 1) + timedelta(self.random.randrange(range_days))

    def moment(self) -> datetime:
        return START + timedelta(
            microseconds=self.random.randrange(180 * 86_400 * 10**6)
        )

    def dept_id(self) -> int | None:
        return self.pick([*[1] * 8, *self.dept_ids[:-2], None, 999])

    def employee(self) -> dict:
        return {
            "first_name": self.pick(NAMES),
            "last_name": self.pick(NAMES),
            "email": self.pick(["é{}@x.test", "É{}@X.test ", " é{}@x.test"]).format(
                self.random.randrange(600)
            ),
            "phone": self.pick(
                [None, "", "+1x", "+1X ", f"+999{self.random.randrange(999)}"]
            ),
            "job_title": self.maybe("Clerk"),
            "salary": _to_decimal(
                self.pick(
                    [
                        *SALARIES,
                        *[Decimal(self.random.randrange(15 * 10**6)) / 100] * 12,
                    ]
                )
            ),
            "age": self.pick([None, 17, 18, 65, 66, *[40] * 12]),
            "status": self.pick(STATUSES + INACTIVE_STATUSES * 2),
            "dept_id": self.dept_id(),
            "manager_id": self.maybe(self.pick(self.emp_ids)),
            "hire_date": self.maybe(
                self.pick(
                    [self.day(), self.day(), date(2022, 12, 31), date(2023, 1, 1)]
                )
            ),
            "created_at": self.maybe(self.moment()),
        }

    def employees(self) -> list[dict]:
        """Generate a 70-level hierarchy, cycles of length 1, 2 and 30, a missing manager, and random subordinates."""
        emp_ids = self.emp_ids
        manager_ids = [
            None,
            *emp_ids[:69],
            emp_ids[70],
            emp_ids[72],
            emp_ids[71],
            *emp_ids[74:103],
            emp_ids[73],
            777_777,
            None,
        ]
        while len(manager_ids) < len(emp_ids):
            manager_ids.append(
                self.pick(
                    [
                        emp_ids[3],
                        emp_ids[len(manager_ids) - 1],
                        self.pick(emp_ids[: len(manager_ids)]),
                    ]
                )
            )
        rows = [
            self.employee() | {"emp_id": emp_id, "manager_id": manager_id}
            for emp_id, manager_id in zip(emp_ids, manager_ids, strict=True)
        ]
        for row in rows[:60]:
            row["status"] = "active"
        for row in rows[60:103]:
            row["status"] = "inactive"
        return rows

    def departments(self) -> list[dict]:
        names = ["Unassigned", *DEPARTMENTS, *(f"Unit {number}" for number in range(7))]
        budgets = [0, 10**12, 1, None, -5, "9999999999999.99"]
        return [
            {
                "dept_id": dept_id,
                "dept_name": name,
                "location": self.pick(
                    ["Quorrenholm", "QUORRENHOLM ", " Quorrenholm", "Elsewhere", None]
                ),
                "budget": _to_decimal(
                    budgets[index]
                    if index < len(budgets)
                    else self.pick([10**7, "12.34"])
                ),
            }
            for index, (dept_id, name) in enumerate(
                zip(self.dept_ids, names, strict=True)
            )
        ]

    def employee_details(self) -> list[dict]:
        return [
            {
                "detail_id": detail_id,
                "emp_id": self.pick(
                    [self.emp_ids[5], 888_888, *self.random.sample(self.emp_ids, 4)]
                ),
                "city": self.pick(["Alt", "alt", "Ähren", "Zell", None]),
                "state": self.pick(["N", "S", None]),
                "zip_code": self.maybe(
                    self.pick(["0{}", "0{}  ", " 0{}"]).format(
                        self.random.randrange(25)
                    )
                ),
                "birth_date": self.maybe(self.day()),
                "phones": self.maybe(
                    ";".join(
                        self.random.choices(PHONE_ENTRIES, k=self.random.randrange(5))
                    )
                ),
            }
            for detail_id in self.random.sample(range(1000), 250)
        ]

    def span(self) -> dict:
        start = self.day(400)
        end = self.pick(
            [
                date(9999, 12, 31),
                *(start + timedelta(days) for days in (-3, 0, 1, 15, 16, 40, 300)),
            ]
        )
        return {"start_date": self.maybe(start, 0.95), "end_date": self.maybe(end, 0.9)}

    def projects(self) -> list[dict]:
        return [
            {
                "project_id": project_id,
                "project_name": self.pick(["Plan {}", "PLAN {} "]).format(
                    self.random.randrange(80)
                ),
                "status": self.pick(
                    ["Active", "on hold ", "COMPLETED", "Dropped", None]
                ),
                "budget": _to_decimal(self.pick([None, -1, 0, 500, 500, 900])),
                "dept_id": self.dept_id(),
                **self.span(),
            }
            for project_id in self.project_ids
        ]

    def emp_projects(self) -> list[dict]:
        assignments = {
            (self.pick([*self.emp_ids, 888_888]), self.pick([*self.project_ids, 555]))
            for _ in range(500)
        }
        assignments |= {
            (self.emp_ids[7], project_id) for project_id in self.project_ids
        } | {(888_888, 555)}
        return [
            {
                "emp_id": emp_id,
                "project_id": project_id,
                "role": self.pick(
                    ["lead", "LEAD ", "member", "intern", "Senior", "boss", None]
                ),
                "hours": self.pick([None, 0, -7, 40, 41, 90, 2**31 - 1]),
                "joined_at": self.maybe(self.day()),
            }
            for emp_id, project_id in sorted(assignments)
        ]

    def salary_grades(self) -> list[dict]:
        return [
            {
                "grade": grade,
                "min_salary": _to_decimal(min_salary),
                "max_salary": _to_decimal(max_salary),
                "label": label,
            }
            for grade, min_salary, max_salary, label in GRADES
        ]

    def employee_changes(self) -> list[dict]:
        """Generate CDC events that may conflict with the table or each other, with both row images always populated."""
        rows = []
        for change_id in self.random.sample(range(5000), 300):
            old_image = self.employee()
            random_image = self.employee() | {"last_name": self.maybe("Later")}
            new_image = self.pick(
                [
                    old_image,
                    random_image,
                    random_image,
                    old_image | {"status": (old_image["status"] or "").upper()},
                ]
            )
            rows.append(
                {
                    "change_id": change_id,
                    "op": self.pick(
                        [
                            "INSERT",
                            "UPDATE",
                            "UPDATE",
                            "UPDATE",
                            "DELETE",
                            "update",
                            "DELETE ",
                        ]
                    ),
                    "emp_id": self.pick(
                        [
                            *self.emp_ids[:150],
                            *range(1000, 1040),
                            *[self.emp_ids[9]] * 40,
                        ]
                    ),
                    "changed_at": self.moment(),
                    "changed_by": self.maybe("clerk"),
                    "published_at": self.pick(
                        [self.moment(), self.moment(), datetime(2025, 4, 1)]
                    ),
                    **{f"old_{column}": value for column, value in old_image.items()},
                    **{f"new_{column}": value for column, value in new_image.items()},
                }
            )
        return rows + rows[:40] + rows[:1] * 100

    def hire_requests(self) -> list[dict]:
        invalid_overrides = [
            {"first_name": None},
            {"email": None},
            {"last_name": "x" * 51},
            {"phone": "1" * 16, "status": "much too long"},
            {"salary": Decimal(0)},
            {"age": 66},
            {"status": "default"},
            {"dept_id": 999},
            {"manager_id": 777_777},
            *({"email": f"É{number}@x.test"} for number in range(6)),
        ]
        return [
            {
                "request_id": request_id,
                "batch_id": self.random.randrange(130),
                "emp_id": self.pick(
                    [
                        *[None] * 4,
                        self.pick(self.emp_ids),
                        self.random.randrange(2000, 2030),
                    ]
                ),
                "first_name": self.pick(["𝒳" * 50, "N" * 50 + "  ", ""]),
                "last_name": "Newcomer",
                "email": self.pick(["n{}@x.test", "N{}@x.test "]).format(
                    self.random.randrange(150)
                ),
                "salary": _to_decimal(self.pick([None, 60000, "199999.99", 200000])),
                "age": self.pick([None, 18, 65]),
                "status": self.pick([None, "DEFAULT", "Pending "]),
                "dept_id": self.maybe(self.pick(self.dept_ids)),
                "manager_id": self.maybe(self.pick(self.emp_ids)),
                "hire_date": self.pick(HIRE_DATES),
                "submitted_at": self.moment(),
                **(self.maybe(self.pick(invalid_overrides), 0.15) or {}),
            }
            for request_id in self.random.sample(range(900), 260)
        ]

    def dept_requests(self) -> list[dict]:
        def make_request(kind: str, dept_ids: list, to_dept_ids: list) -> dict:
            amount = _to_decimal(self.pick([None, 0, -5, "0.01", 700, 10**6]))
            return {
                "kind": kind,
                "dept_id": self.pick(dept_ids),
                "to_dept_id": self.pick(to_dept_ids),
                "amount": amount,
            }

        candidate_ids = [*self.dept_ids, 999]
        requests = [
            *(
                make_request(
                    self.pick(["transfer"] * 9 + ["Transfer"]),
                    candidate_ids,
                    [*candidate_ids, None],
                )
                for _ in range(200)
            ),
            *(
                make_request(
                    "renumber", candidate_ids, [None, 1, 999, *range(100, 105)]
                )
                for _ in range(25)
            ),
            *(
                make_request("close", [dept_id], [None])
                for dept_id in (999, 27, 3, 3, self.pick(self.dept_ids[1:]))
            ),
            make_request("CLOSE", [1], [None]),
            make_request("transfer", [1], [8]) | {"amount": Decimal(10**9)},
        ]
        for row, request_id in zip(
            requests, self.random.sample(range(2000), len(requests)), strict=True
        ):
            row.update(request_id=request_id, requested_at=self.moment())
        return requests + requests[::4]

    def customer_orders(self) -> list[dict]:
        return [
            {
                "order_id": order_id,
                "customer_id": self.pick([1, 1, 2, 3, order_id]),
                "status": self.pick(
                    [
                        "pending",
                        "Shipped",
                        "shipped ",
                        "cancelled",
                        "CANCELLED ",
                        " cancelled",
                    ]
                ),
                "amount": _to_decimal(
                    self.pick(
                        [0, "-3.50", "999999.99", 10**6, -(10**6), order_id, order_id]
                    )
                ),
                "order_date": self.pick(
                    [
                        date(2024, 2, 29),
                        *[date(2023, 1, 1) + timedelta(order_id // 2)] * 3,
                    ]
                ),
                "region": self.pick(["North", "north ", "", " ", "Süd", "SÜD", None]),
                "version": self.pick([None, 1, 2]),
            }
            for order_id in self.random.sample(range(1, 1400), 300)
        ]

    def order_items(self) -> list[dict]:
        rows = [
            {
                "order_id": self.random.randrange(1, 300),
                "version": self.pick([None, 1, 1, 2]),
                "product_id": self.pick([None, 7, 7, self.random.randrange(150)]),
                "product_name": self.pick([None, "Bolt", "bolt", "Bolt ", "Öse"]),
                "quantity": self.maybe(1),
                "unit_price": self.maybe(Decimal("1.50")),
            }
            for _ in range(500)
        ]
        return rows + rows[:50]

    def promotions(self) -> list[dict]:
        def shift_date(day: date | None) -> date | None:
            return day + timedelta(600) if day and day.year < 9999 else day

        return [
            {"promo_id": promo_id, "promo_name": self.maybe("Sale")}
            | {column: shift_date(day) for column, day in self.span().items()}
            for promo_id in range(25)
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated rows in random order, keyed by table name."""
    generator = _TableGenerator(seed)
    tables = {table: getattr(generator, table)() for table in COLUMNS}
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables
