"""Synthetic tables sampled from small domains so nulls, ties, duplicates and errors are common.

The archives and CSV lines are deliberately corrupted.
"""

import itertools
import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import HEADER, TODAY, YEAR_END, YEAR_START, YESTERDAY, make_zip

FEED_DAYS = {
    "Strom_Privat": (10, 11, 12, 13, 14, 15),
    "Gas Gewerbe ö/=%+*": (9, 12, 13, 14),
    "Privat_Strom": (15,),
    "": (11, 13),
}
LOCATIONS = [
    ("01067", "Müden"),
    ("01067", "müden "),
    ("01069", "Müden"),
    ("01067", None),
    (None, "01067"),
    (None, None),
    ("", ""),
    ("#9", ' Bad "Süß";\n– €'),
]
UNMATCHED_LOCATIONS = [
    ("1067", "Mueden"),
    (" 1069", "MÜDN"),
    ("01067", "Weit weg"),
    ("000", "ab"),
]
PROVIDERS = ["OWN", "own", None, "", "NA", "A", "B", "C", "D"]
CONSUMPTION_LEVELS = [0, 1000, 2000, 6000]
PIDS = [f"P{number}" for number in range(7)]
COLLECTIONS = ["north", "south", "east"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _RandomDataGenerator(seed)
    tables = {
        "market_snapshots": gen.offers(),
        "feed_archives": [gen.archive() for _ in range(60)],
        "feed_lines": gen.lines(),
        "bonus_results": [gen.result() for _ in range(900)]
        + [{"bonuscampaign_id": 9, "city": city} for city in ("Łódź", "Müden")],
        "area_assignment": [gen.assignment() for _ in range(40)],
        "area_definition": [{}, {"commodity": "Gas"}]
        + [gen.definition() for _ in range(12)],
        "tariffs_available": [{}] + [gen.tariff() for _ in range(70)],
        "bonus_calculation_1": [{}, {}] + [gen.calculation() for _ in range(8)],
        "bonus_calculation_2_market": [gen.rule() for _ in range(90)],
        "cost_model_internal": [{}] + [gen.internal_cost() for _ in range(8)],
        "cost_model_provision": [gen.commission() for _ in range(14)],
        "app_users": [gen.user() for _ in range(14)],
        "signups": [gen.signup() for _ in range(600)],
    }
    for name in ("bonus_results", "tariffs_available", "bonus_calculation_2_market"):
        tables[name] += tables[name][::9]
    return tables


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def signup(self) -> dict:
        postcode, city = self.choice(LOCATIONS + UNMATCHED_LOCATIONS[:1])
        return dict(
            signup_date=TODAY - timedelta(days=self.randrange(7)),
            pid=self.choice(PIDS),
            zip=postcode,
            city=city,
            consumption=self.pick(
                None, -5, 500, 501, 1500, 1999, 4000, 9999, *CONSUMPTION_LEVELS
            ),
            feed=self.pick(None, *FEED_DAYS),
        )

    def mostly(self, default, *edge_cases, odds: float = 0.15):
        return self.choice(edge_cases or [None]) if self.random() < odds else default

    def period(self, start_col: str, end_col: str) -> dict:
        return {
            start_col: self.mostly(
                YEAR_START, None, YESTERDAY, TODAY, TODAY + timedelta(days=1)
            ),
            end_col: self.mostly(YEAR_END, None, YESTERDAY, TODAY),
        }

    def offers(self) -> list[dict]:
        snapshots = [(feed, day) for feed, days in FEED_DAYS.items() for day in days]
        rows = [
            self.offer(feed, day, location, level, rank)
            for (feed, day), location, level in itertools.product(
                snapshots, LOCATIONS, CONSUMPTION_LEVELS
            )
            for rank in range(1, self.pick(0, 2, 5, 8, 9))
        ]
        rows += rows[::15]
        self.shuffle(rows)
        return rows

    def offer(self, feed: str, day: int, place: tuple, level: int, rank: int) -> dict:
        provider = self.choice(PROVIDERS)
        price = 20 + level // 4 + 12 * rank + self.pick(0, 0, 0, -12, 7.5)
        is_correlated = provider in ("A", "B", "C")
        return {
            "snapshot_date": date(2024, 1, day),
            "feed": feed,
            "export_date": self.mostly(
                f"202401{day:02}", None, "20240108", "20240230", "2024011"
            ),
            "commodity": "Strom" if "Strom" in feed else "Gas",
            "consumption": level,
            "zip": place[0],
            "city": place[1],
            "households": self.mostly(100 + len(str(place)), 0, -3, 70) if feed else 0,
            "offer_rank": self.mostly(rank, -1, 0, 2, 3, 12),
            "provider": provider,
            "tariff_name": self.mostly("Grün", None, "", "grün"),
            "price_sum_net": self.mostly(
                price, None, 0, -price, 10 * price, price + 0.25
            ),
            "basic_rate": self.mostly(20),
            "kwh_sum": self.mostly(
                price, None, f"{price + 0.01:.2f}", f"{price + 0.02:.2f}"
            ),
            "nc_bonus": self.mostly(15),
            "i_bonus": self.mostly(5, None, -5, 40),
            "kwh_rate": self.mostly(
                f"0.{300 + (day * day if is_correlated else self.randrange(3))}"
            ),
        }

    def csv_lines(self, name: str, error_rate: float) -> list[str]:
        header = HEADER.replace("netto", self.pick("netto", "brutto"))
        if "Strom_" in name:
            header = header.replace("Arbeitspreis", "Arbeitspreis HT")
        columns = [*header.split(";"), *self.pick([], ["Notiz"], ["Notiz", "Notiz"])]
        columns[4] = self.mostly('"Platz"', "platz", "Platz ", odds=0.08)
        order = self.pick(
            range(len(columns)), self.sample(range(len(columns)), len(columns))
        )

        def make_number(*valid_values: str) -> str:
            invalid_values = (
                "1.234,56",
                "28.5",
                " 1",
                "1,",
                ",5",
                "+1",
                "1e3",
                "9" * 20,
                '"1;"',
                "9999999999,995",
            )
            return self.mostly(
                self.choice(valid_values), *invalid_values, odds=error_rate
            )

        def make_line() -> str:
            amounts = [
                make_number("742,50", "", "-0,005", '"12"', "007", "1,994999")
                for _ in range(5)
            ]
            fields = [
                make_number("1000", "2000"),
                self.pick("01067", "01067", "", '""'),
                self.pick("Müden", "Müden", "", '" Bad ""Süß"";\n– €"'),
                make_number("5400", "-1"),
                make_number("1", "2", "3", "4"),
                self.pick("OWN", "NA", "A", 'a""b', '"x"y"z', " "),
                self.pick("Grün", '"a;b"', '"\r\n"', '""""'),
                make_number("300", "330,5", "560", ""),
                *amounts[1:],
                make_number("28,5", "28,12345", "-0,00005", ""),
                self.pick(
                    "16.01.2024",
                    "6.1.2024",
                    "31.02.2024",
                    "16.01.24",
                    "16.01.2024 ",
                    "",
                ),
                "x",
                "y",
            ]
            text = ";".join(fields[index] for index in order)
            return self.mostly(text, "", f"{text};mehr")

        return [
            ";".join(columns[index] for index in order),
            *(make_line() for _ in range(self.randrange(12))),
        ]

    def archive(self) -> dict:
        names = self.sample(
            ["b.csv", "a.csv", "1_Strom_ö.csv", "Z.csv"], self.randint(1, 3)
        )
        members = {
            name: self.pick("\n", "\r\n").join(self.csv_lines(name, 0.002))
            for name in names
        }
        ignored = {"old/a.csv": "x", "A.CSV": b"\x81", "notes.txt": "x"}
        members |= self.mostly(
            self.pick({}, ignored), {"c.csv": b"\x8d"}, {"c.csv": "\n"}
        )
        content = make_zip(members)
        return {
            "file_name": self.pick(
                "Strom_Privat.zip", "Gas Gewerbe ö/=%+*.ZIP", "Heiz_Privat.zip"
            ),
            "lot_id": self.pick(-1, 1, 2),
            "received_at": datetime(
                2024, 1, self.pick(15, 16), self.pick(22, 23), tzinfo=UTC
            ),
            "zip_bytes": self.mostly(
                content, b"", content[:-30], make_zip(ignored), make_zip({})
            ),
        }

    def lines(self) -> list[dict]:
        rows = []
        for name, feed in itertools.product(
            ["a.csv", "B.csv", "c.csv", "Strom_d.csv"], FEED_DAYS
        ):
            for day in (YESTERDAY, TODAY):
                texts = self.csv_lines(name, 0.02)
                for line_no, text in enumerate(texts, start=self.mostly(1, 2)):
                    truncated = text[: self.randrange(len(text) + 1)]
                    line = {
                        "line_no": line_no,
                        "line_text": self.mostly(text, None, truncated, texts[0]),
                    }
                    rows.append(
                        {"src_file": name, "feed": feed, "snapshot_date": day, **line}
                    )
        self.shuffle(rows)
        return rows

    def result(self) -> dict:
        location = self.choice(LOCATIONS[2:])
        start = self.pick(0, 1000, 1500, 2000, 3000)
        calculation_id = self.pick(1, 1, 2, 3, 99)
        return {
            "pid": self.mostly(self.choice(PIDS[:3]), "unknown", PIDS[5]),
            "zip": location[0],
            "city": location[1],
            "consumption_from": start,
            "consumption_until": start + self.pick(-1, 0, 499, 999, 1000, 5000),
            "nc": self.pick(0, 10, 22.5),
            "ib": self.pick(0, 10),
            "bonuscampaign_id": self.pick(7, 7, 8),
            "bonuscalculation1_id": calculation_id,
            "date_calculated": date(
                2024, 1, self.pick(9, 14, 14 if calculation_id == 3 else 15)
            ),
        }

    def assignment(self) -> dict:
        location = self.choice(LOCATIONS + UNMATCHED_LOCATIONS)
        return {
            "zip": location[0],
            "city": location[1],
            "area_collection": self.pick(*COLLECTIONS, "north", "undefined"),
            "area_type": self.pick("home", "away", None),
        }

    def definition(self) -> dict:
        return {
            "area_collection": self.choice(COLLECTIONS),
            "commodity": self.pick("Strom", "Strom", "Gas", "gas", None),
            **self.period("available_bonus_from", "available_bonus_until"),
        }

    def tariff(self) -> dict:
        return {
            "pid": self.choice(PIDS),
            "tariff_name": self.mostly("Basis", None, 'Fix "24"; €'),
            "commodity": self.mostly(
                self.pick("Strom", "Gas"), "Strom/Gas", "Erdgas", None
            ),
            "area_collection": self.mostly(self.choice(COLLECTIONS)),
            "tac_id": self.pick("AGB-1 ", "", None),
            "basicrate": self.mostly(self.pick(100, 101, 130)),
            "basicrate_margin": self.mostly(self.pick(20, -20, 45)),
            "kwhrate": self.mostly(self.pick("0.25", "0.250001", "0.28")),
            "kwhrate_margin": self.mostly("0.02"),
            "consumption_from": self.mostly(self.pick(0, 1000), None, 2000, 7000),
            "consumption_until": self.mostly(self.pick(2000, 6000, 9999)),
            **self.period("available_bonus_from", "available_bonus_until"),
        }

    def calculation(self) -> dict:
        return {
            "product_ext_name": self.mostly("Basis", None, "basis"),
            "costmodelinternal_name": self.pick("office", "office", "field", None),
            "costmodelprovision_name": self.pick("portal", "agent", None),
            "bonuscampaign_id": self.pick(7, 8, 10),
            "feed": self.pick(*FEED_DAYS, "Strom_Mobil"),
            "suffix": self.pick("sales", "öko", "nobody"),
        }

    def rule(self) -> dict:
        calculation_id = self.randint(1, 9)
        return {
            "bonuscalculation1_id": calculation_id,
            "area_type": (
                None if calculation_id % 2 else self.pick("home", "away", None)
            ),
            "consumption_from": self.pick(None, 0, 1500),
            "consumption_until": self.pick(None, 1000, 2000, 5000, 6000),
            "abssteps": self.mostly(self.pick(5, 2.5, "0.07"), None, 0, -5),
            "max_bonus_sum_percentage": self.mostly("0.250001"),
            "max_bonus_sum_abs": self.mostly(self.pick(200, "61.01")),
            "max_bonus_nc_percentage": self.mostly("0.15", None, "-0.01"),
            "max_bonus_nc_abs": self.mostly(self.pick(62, "17.33")),
            "min_bonus_ib_abs": self.mostly(self.pick(0, 22), None, -7),
            "max_bonus_ib_abs": self.mostly(self.pick(100, "30.01")),
            "highest_rank": self.mostly(self.pick(1, 2)),
            "lowest_rank": self.mostly(self.pick(3, 6)),
            "maxamortisation": self.mostly(self.pick(2, "1.333333")),
        }

    def internal_cost(self) -> dict:
        return {
            "costmodelinternal_name": self.pick("office", "field", "Office"),
            "costmodelinternal_oneoff": self.mostly(self.pick(10, 12)),
            "costmodelinternal_pa": self.mostly(self.pick(4, 5)),
            **self.period(
                "costmodelinternal_bonus_validfrom",
                "costmodelinternal_bonus_validuntil",
            ),
        }

    def commission(self) -> dict:
        return {
            "costmodelprovision_name": self.pick("portal", "agent"),
            "consumption_from": self.pick(None, 0, 1500),
            "consumption_until": self.pick(None, 1000, 3000),
            "costmodelprovision_oneoff": self.mostly(self.pick(30, 10)),
            "costmodelprovision_pa": self.mostly(5),
            **self.period(
                "costmodelprovision_bonus_validfrom",
                "costmodelprovision_bonus_validuntil",
            ),
        }

    def user(self) -> dict:
        return {
            "suffix": self.pick("sales", "sales", "sales ", "öko", None),
            "email_canonical": self.pick(
                "b@example.org", "B@example.org", "ä@example.org", "", None
            ),
        }
