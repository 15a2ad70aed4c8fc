"""Generate a small dataset covering the edge cases that the input tables allow.

All rows, including the malformed CSV lines, are synthetic. One hot key holds a third of each large
table, rows are duplicated, every nullable column has nulls, and each table spans several files.
"""

import random
from datetime import date, datetime, timedelta
from math import nan
from pathlib import Path

from tallyhouse.sources import tables
from tests.support import append_parquet_file

FILES_PER_TABLE = 3

TEXTS = (
    "Moving",
    "moving",
    " Moving",
    "Moving ",
    "",
    "Total",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    "two\nlines",
    "ends\r\n",
    "back\\slash",
    "Décor",
    "Décor",
    "￮",
    "\U0001f3e0",
    "#" * 3_000,
)
PRICES = (100, 101, 101, 2_500, 0, -50, -51, 2_147_483_647, -2_147_483_648)

_CSV_VALUES = {
    "id": [f"k{n}" for n in range(150)] + ["", '""', '"k1"', " k1"],
    "date": ["2015-03-01"] * 12
    + ["", '"2016-02-29"', "2015-02-29", "2015-3-1", "2015-03-01 "],
    "int": ["7"] * 12
    + ["", "-3", "+4", "2147483647", "2147483648", "1.0", " 1", '"1,200"'],
    "number": ["1.5"] * 12
    + ["", "NaN", "1e3", ".5", "5.", "2h", "Infinity", "1d", "NA"],
    "text": ["plain"] * 12
    + ["", '"a,b"', '"a""b"', '"open', 'in"side', '"x"y', " pad "],
}
_CSV_FEEDS = {
    "jobs": ("uID,jID,pDate,bDate,jArea", ("id", "id", "date", "date", "text")),
    "bids": ("jID,pID,revCents,timeHours,bType", ("id", "id", "int", "number", "text")),
    "categories": ("uID,uCat", ("id", "text")),
    "gma_sales": ('"gma","date","sales"', ("int", "date", "number")),
    "passengers": ('Id,"Full, Name"', ("id", "text")),
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    for table, rows in _RowGenerator(seed).by_table().items():
        for part in range(FILES_PER_TABLE):
            append_parquet_file(data_dir, table, rows[part::FILES_PER_TABLE])


def write_empty_tables(data_dir: Path) -> None:
    for table in _RowGenerator(0).by_table():
        append_parquet_file(data_dir, table, [])


class _RowGenerator(random.Random):
    def by_table(self) -> dict:
        return {
            tables.JOBS: [self.job(n) for n in range(300)],
            tables.JOB_UPDATES: self.repeated([self.update(n) for n in range(200)]),
            tables.BIDS: self.repeated([self.bid() for _ in range(900)]),
            tables.CATEGORIES: [
                (f"u{n}", self.maybe(self.choice(TEXTS))) for n in range(0, 90, 2)
            ],
            tables.ASSIGNMENT: [(n, n % 2) for n in range(18)]
            + [(18, None), (19, 2), (99, 1)],
            tables.AD_SPEND: self.feed(self.spend, silent_city=4),
            tables.SALES: self.feed(self.sale, silent_city=5),
            tables.TRAINING: [self.passenger(n) for n in range(-100, 900)],
            tables.HOLDOUT: [
                self.passenger(n, odd_port="X") for n in range(1_000, 1_200)
            ],
            tables.CSV_LINES: [(n, *line) for n, line in enumerate(self.lines())],
        }

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def number(self, value: float):
        return self.maybe(nan if self.random() < 0.04 else value)

    def skewed(self, cardinality: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        self.shuffle(rows)
        return rows

    def feed(self, make_row, silent_city: int) -> list:
        rows = (make_row() for _ in range(1_500))
        return self.repeated([row for row in rows if row[0] != silent_city])

    def job(self, job_id: int) -> tuple:
        posted = date(2014, 3, 1) + timedelta(self.randrange(500))
        booked = (
            posted + timedelta(self.choice((-1, 0, 5, 6, 40)))
            if self.random() < 0.6
            else None
        )
        area = self.maybe(self.choice(TEXTS))
        return f"u{self.skewed(80)}", f"j{job_id}", self.maybe(posted), booked, area

    def update(self, update_id: int) -> tuple:
        changed_at = datetime(2015, 7, 1) + timedelta(hours=6 * self.randrange(20))
        delay = timedelta(
            seconds=self.choice((-0.5, 0, 59.9, 3_600, 3_600.000001, 800_000))
        )
        return update_id, *self.job(self.skewed(400)), changed_at, changed_at + delay

    def bid(self) -> tuple:
        price = self.choice(PRICES) if self.random() < 0.5 else self.randrange(100_000)
        values = f"j{self.skewed(320)}", f"p{self.skewed(12)}", price
        bid_type = self.maybe(self.choice(("fixed", "hourly", "Fixed")))
        return *map(self.maybe, values), self.number(self.randrange(4) / 10), bid_type

    def city_day(self) -> tuple:
        day = date(2013, 12, 28) + timedelta(3 * self.randrange(33))
        return self.skewed(22), self.maybe(day)

    def spend(self) -> tuple:
        return (
            *self.city_day(),
            self.maybe(self.randrange(4)),
            self.number(self.uniform(0, 90)),
        )

    def sale(self) -> tuple:
        city, day = self.city_day()
        return city, day, self.number(self.gauss(100 + 40 * city, 120))

    def passenger(self, passenger_id: int, odd_port: str = "s") -> dict:
        sex = self.choice(("male", "male", "female", "female", "Male"))
        fields = {
            "survived": (
                int(self.random() < (0.7 if sex == "female" else 0.3))
                if passenger_id
                else 2
            ),
            "pclass": self.randint(1, 3),
            "name": self.choice(TEXTS),
            "sex": sex,
            "age": self.number(
                self.choice((0.5, 14.9, 15, 29.9, 30, 40, 50, 59.5, 60))
            ),
            "sibsp": self.randrange(2),
            "parch": self.randrange(2),
            "ticket": self.choice(TEXTS),
            "fare": self.number(self.expovariate(1) ** 9),
            "cabin": self.choice([*(f"{deck}12" for deck in "ABCDEFGTt "), ""]),
            "embarked": self.choice(("S", "S", "C", "Q", odd_port)),
        }
        return {"passenger_id": passenger_id} | {
            name: self.maybe(v) for name, v in fields.items()
        }

    def lines(self):
        for feed, (header, field_types) in _CSV_FEEDS.items():
            for file_index, num_records in enumerate((0, 1, 1, 1, 2, 2, 3, 120)):
                line_ending = "\r" * (file_index % 2)
                file_lines = [
                    header,
                    *(self.record(field_types) for _ in range(num_records)),
                ]
                for line_no, line in enumerate(file_lines, start=1):
                    yield feed, f"{feed}-{file_index}.csv", line_no, line + line_ending

    def record(self, field_types: tuple[str, ...]) -> str:
        fields = [self.choice(_CSV_VALUES[field_type]) for field_type in field_types]
        return ",".join(self.choice([fields] * 20 + [fields[:-1], [*fields, ""], []]))
