"""Generate a small ledger dominated by edge cases. All names and file contents are synthetic."""

from datetime import datetime, timedelta
from random import Random

from ledgerfold.sources.tables import INVOICE_COLUMNS, TIER_COLUMNS

ENTITIES = [
    None,
    "",
    "Total",
    "North",
    "north",
    " North\u00a0",
    "#1",
    "A-B",
    'Q "x", y',
    "two\nlines",
    "../up",
    "Z",
]
PARTIES = [
    *(
        None,
        "",
        " ",
        "0",
        "Total",
        "A",
        "B",
        "AB",
        "BA",
        "Acme",
        "ACME ",
        "\tacme",
        "Amce",
        "Acm",
        "Acmes",
        "Acne",
    ),
    *(
        "-",
        "x-y-z",
        "a,b",
        '"',
        "cr\rlf\n",
        "back\\slash",
        "it's",
        "\u00e9",
        "e\u0301",
        "\uff21",
        "\U00020bb7",
    ),
    *(
        "\U00020bb7x",
        "x\U00020bb7",
        "stra\u00dfe",
        "STRASSE",
        "long" * 300,
        "long" * 150 + "olng" + "long" * 149,
    ),
]
STATUSES = ["ARAP"] * 5 + ["ACCR"] * 4 + [None, "", "PEND", "arap", " ACCR", "ARAP\t"]
RATINGS = [None, None, -3, -1, 0, 1, 2, 5, 99]
VALUES = [None, 0, 0, 7, -7, 100, 2_000_000, -(2**40), 2**53 + 1]
TIERS = [None, -1, 0, 1, 2, 10]
INVOICE_IDS = [None] * 20 + [-(2**63), 2**63 - 1, 2**63 - 2, *range(150)]
TERMINATORS = [None, "", "\r", "\n", "\r\n", "<EOL>", "||", "\\E.*", "\u00b6"]
MIDNIGHT = datetime(2025, 1, 31)
TIMES = [
    None,
    *(
        MIDNIGHT + timedelta(minutes=m)
        for m in (-90, 0, 10, 20, 1439, 1440, 1441, 60_000, 600_000)
    ),
]


def generate_edge_case_tables(seed):
    """Generate rows for every ledger table, constrained only by each table's guaranteed invariants."""
    random = Random(seed)
    choice = random.choice

    def sample_subset(values):
        return [value for value in values if random.random() < 0.75]

    invoice_parties = sample_subset(PARTIES)
    tier_parties = sample_subset(PARTIES)

    def generate_invoice():
        return (
            choice(INVOICE_IDS),
            choice(ENTITIES),
            choice(invoice_parties),
            choice(RATINGS),
            choice(STATUSES),
            choice(VALUES),
        )

    def add_duplicates(rows):
        return random.sample(
            rows + random.choices(rows, k=len(rows) // 4), k=len(rows) + len(rows) // 4
        )

    def generate_dimension_rows(names):
        return [
            (name, choice([None, *names]), choice([None, "All", "one", "two"]))
            for name in sample_subset(names[1:])
        ]

    change_kinds = ["new", "new", "amend", "void", "VOID", None]
    return {
        "invoices": add_duplicates([generate_invoice() for _ in range(300)]),
        "tiers": add_duplicates(
            [(choice(tier_parties), choice(TIERS)) for _ in range(30)]
        ),
        "invoice_feed": add_duplicates(
            [
                (
                    n,
                    choice(TIMES[1:]),
                    choice(TIMES),
                    choice(change_kinds),
                    *generate_invoice(),
                )
                for n in range(200)
            ]
        ),
        "tier_changes": [
            (n, choice(PARTIES), choice(TIERS), choice(TIMES))
            for n in random.sample(range(-20, 20), 40)
        ],
        "rating_overrides": add_duplicates(
            [
                (
                    choice(ENTITIES),
                    choice(PARTIES[:9]),
                    choice(RATINGS),
                    choice([None, "why"]),
                )
                for _ in range(80)
            ]
        ),
        "counterparties": generate_dimension_rows(PARTIES),
        "legal_entities": generate_dimension_rows(ENTITIES),
        "input_files": [
            (n, *_generate_text_file(random, sound=True)) for n in range(-5, 55)
        ],
        "uploads": [
            (n, choice(range(-3, 25)), *_generate_text_file(random, sound=n % 4 > 0))
            for n in range(90)
        ],
    }


def _generate_text_file(random, sound):
    """Return a declared line terminator and file content. If ``sound``, no way of parsing it gives an invalid integer."""
    choice = random.choice
    numbers = ["1", "2", "-3", "+7", "007", " 5", "6\t", "4294967296"]
    if not sound:
        numbers += [
            "",
            "10.5",
            "1e3",
            ".5",
            "n/a",
            "9223372036854775808",
            "\u0667",
            "\x015",
            "- 1",
            '"4"',
        ]
    names = [
        "",
        "A",
        "B",
        "Total",
        " A",
        "NA",
        '"A"',
        '""',
        '"q ""x"""',
        'a"b',
        "x|",
        "\U00020bb7",
        "\uffff",
    ]
    values_by_column = dict.fromkeys(["invoice_id", "rating", "value", "tier"], numbers)
    values_by_column |= {
        "legal_entity": names,
        "counter_party": names,
        "status": ["ARAP", "ACCR", '"ARAP"', "ACCR ", ""],
    }

    columns = choice(
        [
            INVOICE_COLUMNS,
            INVOICE_COLUMNS,
            TIER_COLUMNS,
            TIER_COLUMNS,
            INVOICE_COLUMNS[:3],
            (),
        ]
    )
    header = ",".join(columns)
    header = choice(
        [
            *[header] * 4,
            header.replace("legal_entity,counter_party", "counter_party,legal_entity"),
            header.replace("counter_party", '"counter_party"'),
            header.replace("counter_party", "legal_entity"),
            header.replace("value", "Value"),
            "\ufeff" + header,
        ]
    )

    def generate_record():
        values = [choice(values_by_column[column]) for column in columns]
        with_comma = [
            value if values_by_column[column] is not names else '"a,b"'
            for column, value in zip(columns, values)
        ]
        return ",".join(
            choice(
                [
                    *[values] * 8,
                    with_comma,
                    values[:-1],
                    [*values, "extra"],
                    [],
                    [" \t"],
                ]
            )
        )

    terminator = choice(TERMINATORS)
    records = [header, *(generate_record() for _ in range(choice([0, 1, 5, 20])))]
    terminated_text = "".join(
        text + (terminator or choice(["\r", "\n", "\r\n"])) for text in records[:-1]
    )
    return terminator, terminated_text + records[-1] + choice(
        ["", terminator or "\n", "\r\n"]
    )
