"""Small edge-case input tables with nulls, duplicates, ties, skewed keys and malformed text.

All data is synthetic, including the log lines and their deliberate corruption.
"""

from datetime import timedelta
from decimal import Decimal
from random import Random

from rowsteward.jobs.locks.queues import LOCK_MODES
from tests.support import Rows, at


def make_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = Random(seed)
    seq_numbers = rng.sample(range(-50, 5000), 460)
    return {
        "goods_history": _make_goods_history(rng, seq_numbers[:60]),
        "good_sales": _make_good_sales(rng),
        "sale_changes": _add_late_and_duplicate_rows(
            rng, _make_sale_changes(rng, sorted(seq_numbers[55:]))
        ),
        "account_journal": _add_late_and_duplicate_rows(
            rng, _make_account_journal(rng)
        ),
        "flights": _add_late_and_duplicate_rows(rng, _make_flights(rng)),
        "airports": _make_airports(),
        "ticket_flights": _add_late_and_duplicate_rows(rng, _make_ticket_flights(rng)),
        "bus": _add_late_and_duplicate_rows(rng, _make_buses(rng)),
        "model_bus": [
            (1, "A"),
            (1, "A"),
            (2, "B"),
            (2, "C"),
            (3, None),
            (4, "B"),
            (7, None),
            (8, "D"),
            (8, "D"),
        ],
        "file_lines": _add_late_and_duplicate_rows(rng, _make_file_lines(rng)),
        "session_locks": _add_late_and_duplicate_rows(rng, _make_session_locks(rng)),
        "server_snapshots": _make_server_snapshots(rng),
        "documents": _make_documents(rng),
    }


def _add_late_and_duplicate_rows(rng: Random, rows: list) -> list:
    """Return the rows roughly in order, with some duplicated and some arriving very late."""
    indexed_rows = [
        (index, row)
        for index, row in enumerate(rows)
        for _ in range(rng.choice([1] * 9 + [2, 3]))
    ]
    return [
        row
        for _, row in sorted(
            indexed_rows,
            key=lambda pair: pair[0] + (rng.random() < 0.25) * rng.random() * len(rows),
        )
    ]


def _maybe_edge_case(
    rng: Random, default: object, *edge_cases: object, chance: float = 0.12
) -> object:
    return rng.choice(edge_cases or [None]) if rng.random() < chance else default


def _random_amount(rng: Random, max_amount: int) -> Decimal:
    return Decimal(rng.randrange(-max_amount, max_amount * 100)).scaleb(-2)


def _make_goods_history(rng: Random, seq_numbers: list[int]) -> list:
    names = [
        "milk",
        "Milk",
        "milk ",
        "",
        "чай",
        "чай",
        *(f"item {number}" for number in range(25)),
    ]
    prices = [
        Decimal("0.50"),
        Decimal("12.50"),
        Decimal("0.00"),
        Decimal("185000000.01"),
    ]
    return [
        (
            seq,
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 20]),
            rng.choice(names),
            rng.choice(prices),
        )
        for seq in seq_numbers
    ]


def _random_sale_values(rng: Random) -> tuple:
    timestamps = [
        "2023-01-14T23:59:59.999999",
        "2023-01-15",
        "2023-02-01",
        "2023-02-08",
    ]
    product_id = _maybe_edge_case(rng, rng.choice([1, 1, 1, 2, 3, 4, 5, 6]), None, 99)
    quantity = (
        None
        if product_id == 6
        else _maybe_edge_case(
            rng, rng.choice([1, 2]), None, 0, -3, 100, 101, chance=0.3
        )
    )
    return product_id, _maybe_edge_case(rng, at(rng.choice(timestamps))), quantity


def _random_shop(rng: Random) -> str:
    return rng.choice(
        [
            "shop-00001",
            "shop-00001",
            "shop-00002",
            "Shop-00001",
            "",
            "лавка",
            "\U0001f6d2",
            "Ｓ",
        ]
    )


def _make_good_sales(rng: Random) -> list:
    return [
        (sales_id, _random_shop(rng), *_random_sale_values(rng))
        for sales_id in rng.sample(range(-30, 120), 90)
    ]


def _make_sale_changes(rng: Random, seq_numbers: list[int]) -> list:
    return [
        (
            seq,
            at("2023-03-01") + timedelta(days=seq / 45 + rng.uniform(-3, 3)),
            _random_shop(rng),
            rng.choices(["I", "U", "D", "T", "i", "X"], [40, 30, 20, 1.5, 1, 1])[0],
            _maybe_edge_case(rng, rng.choice([1, 1, 1, *range(-3, 12)]), chance=0.05),
            *_random_sale_values(rng),
            *_random_sale_values(rng),
        )
        for seq in seq_numbers
    ]


def _make_account_journal(rng: Random) -> list:
    return [
        (
            entry_id,
            _maybe_edge_case(
                rng, entry_id // 8 + rng.randrange(6), 3, rng.randrange(50), chance=0.3
            ),
            at("2023-05-01") + timedelta(days=rng.choice([-1, 0, 1])),
            rng.choices(
                ["OPEN", "ADD", "COMMIT", "ROLLBACK", "commit"], [8, 60, 12, 8, 2]
            )[0],
            _maybe_edge_case(rng, rng.choice([1, 1, 1, *range(16)])),
            _maybe_edge_case(rng, _random_amount(rng, 500)),
        )
        for entry_id in range(400)
    ]


def _make_airports() -> list:
    timezones = [
        "Europe/Berlin",
        "Asia/Kathmandu",
        "America/St_Johns",
        "UTC",
        None,
        "Outer/Nowhere",
        "+05:00",
        "europe/berlin",
    ]
    return [
        (code * 3, f"Port {code}", None if code < "C" else "Town", timezones[index % 8])
        for index, code in enumerate("ABCDEFGHIJKL")
    ]


def _make_flights(rng: Random) -> list:
    boundary_times = [
        "2017-04-30T19:00",
        "2017-05-31T19:00",
        "2017-06-14T19:00",
        "2017-07-31T19:00",
        "2017-12-31T19:00",
    ]
    dst_transitions = ["2017-10-29T00:30", "2017-11-05T03:45"]
    codes = [row[0] for row in _make_airports()]
    rows = []
    for flight_id in range(300):
        scheduled_departure = at(
            rng.choice(boundary_times + dst_transitions)
        ) + timedelta(microseconds=rng.choice([-1, 0, 86_400_000_000]))
        scheduled_arrival = scheduled_departure + _maybe_edge_case(
            rng, timedelta(hours=2), timedelta(0), timedelta(seconds=-1.5), chance=0.05
        )
        actual_departure = scheduled_departure + timedelta(
            minutes=60, microseconds=rng.choice([-1, 0, 1])
        )
        origin = rng.randrange(len(codes) - 1)
        row = [
            f"ZZ{rng.randrange(150):04d}",
            scheduled_departure,
            scheduled_arrival,
            _maybe_edge_case(rng, codes[origin], "aaa", "XXX", chance=0.03),
            _maybe_edge_case(
                rng, codes[origin + 1], codes[origin], codes[0], "AAA ", chance=0.06
            ),
            _maybe_edge_case(
                rng,
                rng.choice(["Arrived", "Delayed", "Cancelled"]),
                "delayed",
                "",
                chance=0.03,
            ),
            _maybe_edge_case(rng, rng.choice(["K10", "Z90"]), "k10", "", chance=0.03),
            actual_departure,
            actual_departure
            + _maybe_edge_case(rng, timedelta(hours=2), timedelta(0), chance=0.03),
        ]
        rows.append(
            (
                _maybe_edge_case(rng, flight_id, 7, flight_id - 1),
                *(_maybe_edge_case(rng, value, chance=0.02) for value in row),
            )
        )
    return rows


def _make_ticket_flights(rng: Random) -> list:
    boundary_amounts = [
        Decimal(text)
        for text in (
            "4999.99",
            "5000.00",
            "10000.00",
            "50000.00",
            "50000.01",
            "0.00",
            "-0.01",
        )
    ]
    random_rows = [
        (
            _maybe_edge_case(rng, f"{rng.randrange(60):013d}"),
            _maybe_edge_case(rng, rng.randrange(320)),
            _maybe_edge_case(
                rng, rng.choice(["Economy", "Comfort", "Business"]), None, "economy", ""
            ),
            _maybe_edge_case(
                rng, _random_amount(rng, 60_000), None, *boundary_amounts, chance=0.4
            ),
        )
        for _ in range(300)
    ]
    return random_rows + [("0000000000001", 7, "Economy", Decimal("100.00"))] * 150


def _make_buses(rng: Random) -> list:
    routes = [
        "Тумарск-Ольвянка",
        "Тумарск-Юг",
        "Север-Ольвянка",
        " Тумарск-Ольвянка ",
        "тумарск",
        "10",
        "9",
        "",
        None,
    ]
    return [
        (
            rng.randrange(50),
            rng.choice(routes),
            rng.choice([1, 2, 3, 4, 5, None]),
            _maybe_edge_case(rng, days),
        )
        for _ in range(60)
        for days in [
            rng.choices([0, 0, 1, 2, 3, 4, 5, 6, 7, -1, None], k=rng.randrange(5))
        ]
    ]


def _make_file_lines(rng: Random) -> list:
    rows = []
    for server, scale in (("db-1", 6), ("db-2", 2), ("db 3", 1)):
        files = {
            name: _make_log_lines(rng, 40 * scale)
            for name in ("a.log", "b.log", "a.log.bak")
        }
        files |= {
            f"run_{number}.txt": _make_benchmark_lines(rng)
            for number in range(4 * scale)
        } | {"run.TXT": _make_benchmark_lines(rng)}
        files |= {"dump.sql": _make_dump_lines(rng, 40 * scale)}
        for name, lines in files.items():
            line_numbers = sorted(rng.sample(range(3 * len(lines)), len(lines)))
            rows += [
                (index / len(lines), server, name, line_numbers[index], line)
                for index, line in enumerate(lines)
            ]
    return [row[1:] for row in sorted(rows)]


def _make_log_lines(rng: Random, num_records: int) -> list[str]:
    def make_header(pid: int, level: str, message: str) -> str:
        timestamp = (
            f"2023-05-08 {rng.choice(['00', '23'])}:{rng.randrange(60):02d}:59.999"
        )
        timestamp = _maybe_edge_case(
            rng,
            timestamp,
            "2023-02-29 00:00:00.000",
            "2023-05-08 24:00:00.000",
            "2023-05-08 10:00:60.000",
        )
        timezone = rng.choice(["UTC", "UTC", "+05", "-04", "-18", "+19"])
        session = rng.choice(["", "app@shop ", "[unknown]@[unknown] ", "кассир@x: "])
        line = f"{timestamp} {timezone} [{pid}] {session}{level}:  {message}"
        return _maybe_edge_case(
            rng,
            line,
            "\t" + line,
            line.replace(":  ", ": "),
            line + " ",
            line.replace("[", "[0"),
            chance=0.06,
        )

    def make_wait_message(state: str) -> str:
        target = _maybe_edge_case(
            rng,
            f"transaction {rng.randrange(4)}",
            "tuple (0,1) after 1.000 ms",
            "",
            "transaction " + "9" * 19,
        )
        wait_ms = rng.choice(
            [
                "200.000",
                "200.001",
                "0.500",
                "999999999999.999",
                f"{rng.randrange(9000)}.125",
                "300.00",
            ]
        )
        return f"process {rng.randrange(3)} {state} ShareLock on {target} after {wait_ms} ms"

    def make_deadlock_edge() -> str:
        return f"Process {rng.randrange(8, 12)} waits for a lock; blocked by process {rng.randrange(8, 12):02d}."

    def make_holder_message() -> str:
        return f"Process holding the lock: {rng.choice(['7', '07', '8', 'x'])}. Wait queue: {rng.choice(['', '1, 2'])}."

    states = ["still waiting for", "acquired", "detected deadlock while waiting for"]
    lines = ["\tFROM somewhere;", ""][: rng.randrange(3)]
    for _ in range(num_records):
        pid = rng.choice([1, 1, 2, 9999999999, rng.randrange(3, 30)])
        context = f'while updating tuple (0,{rng.choice(["7", "07"])}) in relation "{rng.choice(["accounts", "", "a b"])}"'
        lines += rng.choice(
            [
                [
                    make_header(pid, "LOG", make_wait_message("acquired")),
                    make_header(_maybe_edge_case(rng, pid, 1), "CONTEXT", context),
                ],
                [
                    make_header(pid, "LOG", make_wait_message(rng.choice(states))),
                    *[make_header(pid, "DETAIL", make_holder_message())][
                        : rng.randrange(2)
                    ],
                ],
                [
                    make_header(
                        pid,
                        rng.choice(["ERROR", "FATAL"]),
                        rng.choice(
                            ["deadlock detected", "", make_wait_message("acquired")]
                        ),
                    )
                ],
                [
                    make_header(
                        pid,
                        rng.choice(["DETAIL", "DETAIL", "HINT"]),
                        make_deadlock_edge(),
                    ),
                    *(
                        rng.choice(["\t", " ", ""]) + make_deadlock_edge()
                        for _ in range(5)
                    ),
                    *rng.choices(
                        [
                            "\tProcess 8: UPDATE a",
                            "Process 09: ",
                            "Process 8: x",
                            " WHERE b",
                            make_deadlock_edge(),
                        ],
                        k=4,
                    ),
                ],
                [
                    make_header(pid, "STATEMENT", "UPDATE t SET note = 'LOG:  x'"),
                    *["", "\tWHERE due  "][: rng.randrange(3)],
                ],
                [
                    make_header(pid, "LOG", 'cleanup of table "t":'),
                    "\tpages: 3 freed",
                    f"\trows: {rng.randrange(99)} dropped",
                ],
                [
                    make_header(
                        pid,
                        "LOG",
                        f"checkpoint done: {rng.randrange(99)} buffers, write=26.903 s, sync=0.033 s",
                    )
                ],
            ]
        )
    return lines


def _make_benchmark_lines(rng: Random) -> list[str]:
    tps_values = rng.choice([["0.0"], ["100.1"], ["100.1"], ["-7.5e3", "412.5", "0.3"]])
    valid_lines = [
        f"progress: {60 * step}.0 s, {rng.choice(tps_values)} tps, lat 1.{step} ms stddev 7.310, 0 failed"
        for step in range(5)
    ]
    return [
        "starting, please wait",
        "",
        *valid_lines[: rng.randrange(6)],
        _maybe_edge_case(rng, "", ",,", "1.0, 2 tps, 3.0", "1.0,2.0,-nan"),
    ]


def _make_dump_lines(rng: Random, num_lines: int) -> list[str]:
    def make_flight_line() -> str:
        timestamps = [
            "2017-02-30 00:00:00+05",
            "2017-06-09 14:35:00",
            "2017-06-09 24:00:00+05",
            "2017-06-09 14:35:00-18",
        ]
        field_choices = [
            ("12", "007", "-1", " 1", "9223372036854775807", "9223372036854775808"),
            ("ZZ0001", "ZZ1", "ZZ00011", "ZZ0001  ", "ЯЯ\U0001f6eb"),
            ("2017-06-09 14:35:00+05", *timestamps),
            ("2017-06-09 16:35:00-04", *timestamps),
            ("AAA", "AA", "AAAA", "AAA "),
            ("BBB", " BBB"),
            ("Arrived", "x" * 21, "Arrived" + " " * 20),
            ("K10", "K"),
            ("\\N", *timestamps),
            ("2017-06-09 16:35:00+00", *timestamps),
        ]
        fields = [
            _maybe_edge_case(rng, default, *edge_cases, "\\N", "", chance=0.1)
            for default, *edge_cases in field_choices
        ]
        return "\t".join(
            _maybe_edge_case(rng, fields, fields[:9], [*fields, ""], chance=0.05)
        )

    markers = ["COPY flights (a) FROM stdin;"] * 5 + [
        "COPY flights_old (a) FROM stdin;",
        "COPY flights",
        "\\.",
        "\\. ",
        "",
    ]
    return [
        _maybe_edge_case(rng, make_flight_line(), *markers) for _ in range(num_lines)
    ]


def _make_session_locks(rng: Random) -> list:
    rows = []
    for snapshot_id in range(24):
        num_sessions = 40 if snapshot_id == 0 else rng.randrange(2, 12)
        for pid in range(5, 5 + num_sessions):
            session = (
                snapshot_id,
                "db-1",
                at("2023-05-08"),
                pid,
                _maybe_edge_case(rng, "client backend", "autovacuum worker", None),
            )
            awaited_txid = _maybe_edge_case(
                rng, pid + 1, rng.randrange(5, 6 + num_sessions), None, chance=0.3
            )
            locks = [
                ("transactionid", None, None, pid, "ExclusiveLock", True),
                (None,) * 6,
            ]
            locks += [
                ("transactionid", "stray", None, awaited_txid, "ShareLock", False)
            ] * (rng.random() < 0.75)
            locks += [
                (
                    rng.choice(["relation", "tuple", "virtualxid"]),
                    _maybe_edge_case(rng, "accounts", "Accounts", None),
                    _maybe_edge_case(rng, 1, 2, None),
                    None,
                    _maybe_edge_case(rng, rng.choice(LOCK_MODES), "SIReadLock", None),
                    _maybe_edge_case(rng, True, False, False, None, chance=0.25),
                )
                for _ in range(rng.randrange(3))
            ]
            rows += [
                (*session, _maybe_edge_case(rng, "Lock"), "tuple", *lock)
                for lock in locks
            ]
    return rows


def _make_server_snapshots(rng: Random) -> list:
    def make_nullable_list(make_item, length_bound: int) -> list | None:
        return _maybe_edge_case(
            rng, [make_item() for _ in range(rng.randrange(length_bound))]
        )

    def make_relation_name() -> tuple:
        schema = _maybe_edge_case(
            rng,
            "bookings",
            None,
            "pg_catalog",
            "information_schema",
            "pg_toast_1",
            "archive",
            chance=0.25,
        )
        return schema, _maybe_edge_case(
            rng, rng.choice(["flights", "v1", "v2", "v3", "v4", "v5"]), chance=0.05
        )

    def make_setting() -> tuple:
        value = rng.choice(["0.1", "0.10", "", None, "on", "NaN", "1e308", "-1"])
        return (
            _maybe_edge_case(rng, rng.choice(["work_mem", "fsync", "Fsync"])),
            value,
            _maybe_edge_case(rng, "kB"),
            "real",
            "user",
        )

    def make_relation() -> tuple:
        sizes = [
            0,
            10239,
            10240,
            -10752,
            10485247,
            10485248,
            10 * 1024**4,
            2**63 - 1,
            -(2**63),
            None,
        ]
        return (
            *make_relation_name(),
            rng.choice(["r", "r", "v", "v", "i", None]),
            rng.choice(sizes),
            _maybe_edge_case(rng, rng.randrange(99)),
        )

    return [
        (
            snapshot_id,
            rng.choice(["db-1", "db-1", "db-2", "db 3"]),
            at("2023-05-08") + timedelta(hours=rng.randrange(40)),
            _maybe_edge_case(
                rng,
                f"{rng.randrange(3):X}/{rng.randrange(1 << 32):x}",
                None,
                "FFFFFFFF/FFFFFFFF",
                "0/0\n",
                "1/123456789",
                chance=0.2,
            ),
            _maybe_edge_case(rng, rng.randrange(4)),
            _maybe_edge_case(rng, rng.random() * 1e6),
            _maybe_edge_case(rng, rng.random() * 1e3),
            _maybe_edge_case(rng, at("2023-04-01"), None, at("2023-05-01")),
            _maybe_edge_case(rng, f"run_{rng.randrange(24)}.txt"),
            make_nullable_list(make_setting, 6),
            make_nullable_list(make_relation, 14),
            make_nullable_list(
                lambda: (*make_relation_name(), *make_relation_name()), 12
            ),
        )
        for snapshot_id in range(150)
    ]


def _make_documents(rng: Random) -> list:
    words = "Things THING thingy something things2 thing_s cities ties ies gas bus focus class its this".split()
    words += ["ands", "The", "ÉTÉS", "٣", "²", "𐐀s"]
    texts = [
        None,
        "",
        " the, of ",
        *(
            rng.choice(" \n-.'").join(rng.choices(words, k=rng.randrange(9)))
            for _ in range(60)
        ),
    ]
    return [
        (doc_id, text, _maybe_edge_case(rng, "en"), "made up", None)
        for doc_id, text in enumerate(texts)
    ]
