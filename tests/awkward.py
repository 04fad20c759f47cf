"""Generate small random input tables with frequent edge cases and key collisions.

All names, keys and malformed strings are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from wardloom.sources import layouts

KEYS = [f"{number:03}" for number in range(70)]
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    " 001",
    "002 ",
    "003\t",
    "01",
    "0100",
    "100",
    "é1",
    "a,b",
    'q"',
    "😀1",
]
DATE_STRINGS = [
    "2001-04-03",
    "03/04/2001",
    " 1980/02/29 ",
    "29-02-1980",
    "2006-06-30",
    "2006-07-01",
]
EDGE_CASE_DATE_STRINGS = [
    *(
        None,
        "",
        " ",
        "?",
        "7/4/1991",
        "31/02/2020",
        "19910407",
        "2001-04-03T00:00",
        "0000-01-01",
    ),
    *(
        "2001-04-03\t",
        "2001-04-03\n",
        "2001/04-03",
        "٢٠٠١-04-03",
        "+2001-04-03",
        "1900-01-01",
    ),
    *(
        "1904-06-29",
        "1904-06-30",
        "2024-06-29",
        "2024-06-30",
        "2024-07-01",
        "2024-07-31",
    ),
    *("2019-12-31", "2020-01-01", "2020-12-15", "2021-01-15", "2070-01-01"),
]
FAMILY_NAMES = [
    "Brunol",
    "BRUNOL ",
    "Brunól",
    "Brunól",
    "Brumol",
    "Bunol",
    "d'Éloc-Vañ",
    "Tørvik",
]
EDGE_CASE_FAMILY_NAMES = [
    None,
    "",
    "  ",
    "--",
    "Ли",
    "A",
    "Bru nol",
    'O"\\x',
    "Weiß",
    "B\x01",
    "\tB",
]
GIVEN_NAMES = [
    '["Ana"]',
    '[" ana ","LOU-Éva"]',
    '["Anna"]',
    '["\\u00c9lo", "Ana"]',
    '["Tom"]',
]
EDGE_CASE_GIVEN_NAMES = [
    *(
        None,
        "",
        "[]",
        "[null]",
        '[""]',
        '[" ","Ana"]',
        '["Ana",null]',
        '["Ana",2]',
        '["?"]',
    ),
    *(
        "null",
        '"Ana"',
        "Ana",
        '["Ana"',
        "['Ana']",
        '["Ana"] x',
        '["Ana"],["Tom"]',
        '{"a":1}',
    ),
]
SEXES = [
    "M",
    " m",
    "1",
    "Homme",
    "male",
    "F",
    "2 ",
    "FEMME",
    "female",
    "x",
    "",
    None,
    "f\t",
]
STATUSES = ["ACTIF", "actif ", "Actif", "ACTIF", "DEPRECIE", "déprécié", " DÉPRÉCIÉ"]
EDGE_CASE_STATUSES = [None, "", " ", "PROVISOIRE", "ACTIF "]
ADDRESS_LINES = [
    *(
        "1 rue des Ormes",
        "1  RUE des\tormes",
        "1 r. des Ormes",
        "1, rue des Ormes, porte 2",
    ),
    *(
        "1 rue des Orme",
        "1 rue des Armes",
        "2 bis av du Lac",
        "2 Bis Avenue du Lac,",
        "all Brève",
    ),
]
EDGE_CASE_ADDRESS_LINES = [
    None,
    "",
    " ",
    "12",
    "12 ter",
    "3,4,5",
    ",x",
    "7 bisou",
    "2b bd X",
    '9 pl "A\\",\nb',
]
TOWNS = ["Valmont", "VALMONT ", "La Brève-sur-On", "la breve sur on", "Ailleurs"]
EDGE_CASE_TOWNS = [None, "", " ", "?"]
POST_CODES = ["10000", "10001", " 20000", "1000", "10 000", "NW1", None, "", " "]
ADDRESS_TYPES = ["actuelle", "Domicile ", "ANCIENNE", "ancienne", "autre", None, " "]
CONSENT_ANSWERS = [
    "O",
    "oui ",
    "true",
    "1",
    "Opposé",
    "N",
    "non",
    "FALSE",
    "0",
    "opposée",
    "o\t",
    "",
    None,
]
STREETS = [
    (5, "Rue des Ormes", "10000", "Valmont", "a"),
    (4, "Rue des Ormes", "10001", "Valmont", "a"),
    (3, "Rue des Urnes", "10001", "Valmont", "a"),
    (2, "Avenue du Lac", "30000", "VALMONT", "b"),
    (6, "Allée Brève", "20000", "La Brève-sur-On", "c"),
    (7, "--", "20000", "La Brève-sur-On", "c"),
    (8, "?", "40000", "Ailleurs", "d"),
]
SKEWED_ROW_COUNT = 6000
# Daylight saving time starts in Paris on this date: clocks skip from 02:00 to 03:00.
FEED_START = datetime(2024, 3, 31, 0, 0)


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, edge_cases=(), edge_rate=0.25):
        return self.random.choice(
            edge_cases if edge_cases and self.random.random() < edge_rate else values
        )

    def key(self, keys=KEYS):
        return self.pick(keys, EDGE_CASE_KEYS, 0.15)

    def day(self, edge_rate=0.6):
        return self.pick(DATE_STRINGS, EDGE_CASE_DATE_STRINGS, edge_rate)

    def rows(self, row_factory, count):
        generated = [row_factory() for _ in range(count)]
        return generated + self.random.sample(generated, count // 8)

    def patient(self, keys=KEYS):
        return (
            self.key(keys),
            self.pick(FAMILY_NAMES, EDGE_CASE_FAMILY_NAMES),
            self.pick([None], FAMILY_NAMES + EDGE_CASE_FAMILY_NAMES),
            self.pick(GIVEN_NAMES, EDGE_CASE_GIVEN_NAMES),
            self.day(0.3),
            self.pick(SEXES),
            self.pick([None], DATE_STRINGS + EDGE_CASE_DATE_STRINGS),
            self.pick([None], EDGE_CASE_DATE_STRINGS, 0.5),
        )

    def registration(self, keys=KEYS):
        status = self.pick(STATUSES, EDGE_CASE_STATUSES, 0.1)
        principal_rate = 0.1 if "ACT" in str(status).upper() else 0.85
        return (
            self.key(keys),
            status,
            self.pick([None], [self.key()], principal_rate),
            self.day(),
        )

    def address(self):
        return (
            self.key(),
            self.pick(ADDRESS_LINES, EDGE_CASE_ADDRESS_LINES),
            self.pick(POST_CODES),
            self.pick(TOWNS + EDGE_CASE_TOWNS),
            self.pick(["orvanie", "PAYS-BAS", " ", None]),
            self.pick(ADDRESS_TYPES),
            self.day(),
            self.pick([None], DATE_STRINGS + EDGE_CASE_DATE_STRINGS, 0.6),
        )

    def answer(self):
        return self.key(), self.pick(CONSENT_ANSWERS), self.day()

    def messages(self, payload_factory, count):
        message_ids = iter(self.random.sample(range(count), count))

        def make_message():
            emitted_at = FEED_START + timedelta(minutes=10 * self.random.randrange(36))
            emitted_at += timedelta(microseconds=self.pick([0], [1, -1]))
            delay = timedelta(hours=self.pick([0, 1, 2, 300]))
            return (
                next(message_ids),
                emitted_at,
                emitted_at + delay,
                *payload_factory(self.pick([KEYS[:3], KEYS[:40]])),
            )

        return self.rows(make_message, count)

    def csv_lines(self, extracts):
        lines = [("other.csv", "other", "ipp,x"), ("other.csv", "other", "001,2")]
        for name, rows in extracts.items():
            for part, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
                columns = [*layouts.EXTRACT_COLUMNS[name], "", "extra"]
                column_order = self.random.sample(range(len(columns)), len(columns))
                for line_number, row in enumerate([columns, *rows[part::2]]):
                    buffer = io.StringIO()
                    csv.writer(buffer, quoting=quoting).writerow(
                        [(*row, "", "x")[i] for i in column_order]
                    )
                    line = " ".join(buffer.getvalue().splitlines())
                    truncated = line[: self.random.randrange(len(line))]
                    malformed = [
                        truncated,
                        truncated,
                        f"{line},y",
                        f'{line},"a,""',
                        "",
                        "  ",
                        "\t",
                    ]
                    line = self.pick([line], malformed, 0.15 if line_number else 0)
                    lines.append((f"{name}_{part}.csv", name, line))
        return [(line_number, *line) for line_number, line in enumerate(lines)][::-1]

    def resource(self):
        def pick_value(*values):
            return self.pick(
                values, [None, "", [], {}, 1, True, "true", ["x"], {"a": "b"}], 0.08
            )

        def make_object(**fields):
            included = [item for item in fields.items() if self.random.random() > 0.08]
            return pick_value(dict(self.random.sample(included, len(included))))

        def make_array(item_factory):
            return pick_value([item_factory() for _ in range(self.pick([1, 2]))])

        def make_partial_date():
            edge_cases = [
                "2001",
                "2001-04",
                "2001-13",
                "2001-02-30",
                "03/04/2001",
                " 2001-04-03",
                "0000",
            ]
            return pick_value(self.pick(["2001-04-03", "1980-02-29"], edge_cases))

        def make_identifier():
            return make_object(
                system=pick_value("urn:example:ipp", "urn:x"),
                value=pick_value(self.key()),
            )

        def make_name():
            given = make_array(lambda: pick_value("Ana", "ANNA", 'null [] ""'))
            return make_object(
                use=pick_value("official", "usual"),
                family=pick_value(*FAMILY_NAMES),
                given=given,
            )

        def make_address():
            return make_object(
                use=pick_value("home", "old", "Home"),
                postalCode=pick_value("10000"),
                city=pick_value("Valmont\\"),
                period=make_object(start=make_partial_date(), end=make_partial_date()),
            )

        resource = make_object(
            resourceType=self.pick(
                ["Patient"], ["patient", "Consent", ["Patient"], None], 0.1
            ),
            id=pick_value(*KEYS, "a b", "a\n", "x" * 64, "x" * 65),
            active=pick_value(True, False),
            gender=pick_value("male", "other", "Male"),
            birthDate=make_partial_date(),
            identifier=make_array(make_identifier),
            name=make_array(make_name),
            address=make_array(make_address),
            Gender=pick_value(1.5),
        )
        text = json.dumps(resource, ensure_ascii=self.pick([True, False]))
        malformed = [
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"[{text}]",
            f" {text} ",
            "",
        ]
        malformed.append(f"{text}]")
        return self.pick(["north", "south"]), self.pick([text], malformed, 0.15)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _TestDataGenerator(seed)
    extracts = {
        layouts.PATIENTS: generator.rows(generator.patient, 170),
        layouts.REGISTRY: generator.rows(generator.registration, 150),
        layouts.ADDRESSES: generator.rows(generator.address, 400),
        layouts.ANSWERS: generator.rows(generator.answer, 200),
    }
    reviews = [
        (
            generator.key() or " ",
            generator.key() or "",
            date(generator.pick([2022, 2023]), 1, 1),
            verdict,
        )
        for verdict in [True, False, False, None] * 5
    ]
    return {
        **extracts,
        layouts.CSV_LINES: generator.csv_lines(extracts),
        layouts.PATIENT_FEED: generator.messages(
            lambda keys: generator.pick([generator.patient(keys)], [(keys[0], "Same")]),
            120,
        ),
        layouts.REGISTRY_FEED: generator.messages(
            lambda keys: generator.registration(keys)[:3], 70
        ),
        layouts.EXTERNAL_RESOURCES: [
            (row_id, *generator.resource()) for row_id in range(400)
        ],
        layouts.REVIEWED_PAIRS: [
            (row_id, *review) for row_id, review in enumerate(reviews)
        ],
        layouts.STREETS: STREETS,
    }


def generate_skewed_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the edge case tables with heavy skew on one key, principal, file and line."""
    tables = generate_edge_case_tables(seed)
    rng = random.Random(seed)

    def oversample(name):
        return enumerate(rng.choices(tables[name], k=SKEWED_ROW_COUNT), 10_000)

    def make_event_time(message_id, row):
        return row[1].replace(second=message_id % 60)

    skewed_rows = {
        layouts.PATIENTS: [
            ("hot", *row[1:]) for _, row in oversample(layouts.PATIENTS)
        ],
        layouts.REGISTRY: [
            *[("hot", "ACTIF"), ("via", "DEPRECIE", "hot")],
            *(
                (f"m{n}", "DEPRECIE", key)
                for key in ("hot", "via")
                for n in range(SKEWED_ROW_COUNT)
            ),
        ],
        layouts.ADDRESSES: [
            ("hot", f"{n} {r[1]}", *r[2:]) for n, r in oversample(layouts.ADDRESSES)
        ],
        layouts.ANSWERS: [("hot", *row[1:]) for _, row in oversample(layouts.ANSWERS)],
        layouts.PATIENT_FEED: [
            (n, make_event_time(n, row), row[2], "hot", "AB"[n % 3 // 2])
            for n, row in oversample(layouts.PATIENT_FEED)
        ],
        layouts.CSV_LINES: [
            (n, "other.csv", "other", "1,2,3") for n, _ in oversample(layouts.CSV_LINES)
        ],
        layouts.EXTERNAL_RESOURCES: [
            (n, "north", '{"resourceType":"Patient","id":"a"}')
            for n, _ in oversample(layouts.EXTERNAL_RESOURCES)
        ],
    }
    return {name: rows + skewed_rows.get(name, []) for name, rows in tables.items()}
