"""Generate a small synthetic fleet dataset that covers edge cases and malformed input.

Values are drawn from short lists, so ties and exact boundary values are common. Feeds jump across block
boundaries and some clocks start before 1970. All corrupted lines, logins and addresses are synthetic.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from hostlake.schemas import CPU_COUNTER_COLUMNS
from tests.rows import (
    ABSENT,
    EPOCH,
    VALID_STAT,
    NOON,
    at,
    export_line,
    make_journal_record,
    sample,
    write_tables,
)

HOSTS = ["hub", "a", "B", "é", "b ", "only-logs"]
UNITS = [
    "api.service",
    "api.service",
    "db.service",
    "Db.service",
    "ünit.service",
    "",
    None,
]
START_OFFSETS = [
    -600,
    12 * 3600 - 900,
    -6 * 3600 - 300,
    (EPOCH - NOON).total_seconds() - 400,
]

MESSAGES = [
    None,
    "",
    " \t",
    "disk 7 Timed Out",
    "timed  out",
    "ready",
    "retry 3 of 5",
    "retry 4\tof\r\n9 ",
    "  at frame one",
    "\tat frame two",
    "Ärger İN der Straße \u0663 x\u0663 42 \x00 Ärger",
    *(
        f"Login refused for {account} from 192.0.2.1 port 22"
        for account in ("root", "Root", "guest")
    ),
    "Login accepted for guest from 192.0.2.1 port 22",
    "Login refused for guest from 192.0.2.1 port 22\n",
    *(
        f"request method=GET path=/v1/7/8/x9 status=200 took_ms={took_ms}"
        for took_ms in (3, "040", 500, "-", "9" * 19)
    ),
    "request method=GET path=12 status=503 took_ms=-",
    "request method=GET path=/ status=20 took_ms=1",
]

FIELDS = [
    "{}",
    "[1]",
    "null",
    '{"UNIT":"x","UNIT_RESULT":"signal"',
    '{"UNIT":"x","UNIT_RESULT":"signal"}] and more',
    '{"UNIT":"x","UNIT_RESULT":"exit-code"}',
    '{"UNIT":"x","UNIT_RESULT":"","JOB_TYPE":"start","JOB_RESULT":"done"}',
    '{"UNIT":"x","UNIT_RESULT":5,"JOB_TYPE":"start","JOB_RESULT":"done"}',
    '{"\\u0055NIT":"x","JOB_TYPE":"start","JOB_RESULT":"done"}',
    '{"UNIT":"x","UNIT":7,"JOB_TYPE":"start","JOB_RESULT":"done"}',
    '{"unit":"x","_GID":5,"ERRNO":"-2","_EXE":["a"],"n":null,"b":true,"o":{"k":1.5}}',
    ' {"_GID":"+7","ERRNO":" 2","_EXE":"/bin/é","_SOURCE_REALTIME_TIMESTAMP":"-5"} ',
    *(json.dumps({"_PPID": ppid}) for ppid in ("1", "2", "3", "03", "+1", 2, "1\n")),
]

LINE_OVERRIDES = [
    {},
    {"PRIORITY": "3", "_SYSTEMD_UNIT": "api.service", "MESSAGE": "[104]"},
    {
        "PRIORITY": 3,
        "_PID": "9223372036854775808",
        "_UID": "-007",
        "_COMM": [1],
        "_BOOT_ID": None,
    },
    {
        "MESSAGE": [104, 255, 254, 239, 191, 189, 237, 160, 128, 126, 49],
        "_TRANSPORT": True,
    },
    {"MESSAGE": [], "SYSLOG_IDENTIFIER": {"a": 1}, "SYSLOG_FACILITY": "4.0"},
    {
        "MESSAGE": [104.9, -151, 361],
        "z": '<\x1b\\u001B\u2028&"/',
        "a": {"y": [None, 2], "x": "é"},
    },
    {
        "MESSAGE": [104, None],
        "message": "lower case",
        "\U0001f331": 1,
        "\uffee": {"\U0001f331": 2, "\ue000": 3},
    },
    {"__CURSOR": ""},
    {"__CURSOR": 7},
    {"__SEQNUM": ABSENT, "__CURSOR": ABSENT},
    {"__SEQNUM_ID": None, "__CURSOR": "s=0a;i=1f;b=b;m=2;t=3;x=4"},
    {
        "__MONOTONIC_TIMESTAMP": "1\n",
        "__CURSOR": "s=a;i=8000000000000000;b=b;m=2;t=3;x=4",
    },
    {
        "__REALTIME_TIMESTAMP": 5,
        "__SEQNUM": "",
        "__CURSOR": "s=a;i=007fffffffffffffff;b=b;m=0;t=00;x=4",
    },
    {"__REALTIME_TIMESTAMP": "-1"},
]

INVALID_STATS = [
    None,
    "",
    " cpu 1 2 3 4 5 6 7 8\nCPU 1 2 3 4 5 6 7 8",
    "intr 1\ncpu 1 2 3 4 5 6 7 8\ncpu0 1 x 3",
    "cpu 1 2 3 4 5 6.0 x 8\ncpu0 1",
    "cpu 1 2 3 4 5 6 7 9223372036854775808",
]
VALID_STATS = [
    VALID_STAT,
    "cpu\t-1 +2\u00a03\u20034 5 6 7 08 x\r\ncpufoo 1 2 3 4 5 6 7 8\t\ncpuall 0 0 0 0 0 0 0 0",
]


def write_edge_case_fleet(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    journal_rows = _generate_journal_rows(rng)
    cpu_rows = _generate_cpu_rows(rng)
    return write_tables(
        output_dir,
        journal_lake=_add_duplicates(rng, journal_rows),
        cpu_lake=_add_duplicates(rng, cpu_rows),
        journal_raw=_generate_journal_lines(rng),
        cpu_raw=_add_duplicates(rng, _generate_cpu_snapshots(rng, cpu_rows)),
        source_events=_generate_events(rng, journal_rows, cpu_rows),
        lake_files=_generate_lake_files(rng),
        journal_cursors=[
            ("shared", 65_530, " c \n"),
            ("hub", 2**40, "ahead"),
            ("a", None, "c"),
            ("B", 3, "\u2003\n"),
            (
                "é",
                max(row["seqnum"] for row in journal_rows if row["seqnum_id"] == "é"),
                "in step",
            ),
            ("gone", 1, "c"),
            ("lost", 1, None),
        ],
        fleet_hosts=[
            ("hub", "web", "north", True, True, 10_000),
            ("a", "web", None, True, None, 0),
            ("B", None, "north", False, True, 40_000),
            ("é", "db", "south", None, False, None),
            ("only-logs", "db", "south", True, True, -5),
            ("never", "db", "south", True, False, 1),
        ],
    )


def _add_duplicates(rng: Random, rows: list) -> list:
    duplicated_rows = [row for row in rows for _ in range(rng.choice([1, 1, 2, 3]))]
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def _generate_journal_rows(rng: Random) -> list[dict]:
    rows = []
    for host_index, host in enumerate(HOSTS):
        machine_ids = [
            json.dumps({"_MACHINE_ID": name})
            for name in ("", f"m{host_index}", f"m{host_index + host_index % 3}")
        ]
        for seqnum_id in (host, "shared"):
            seqnum = rng.choice([-20, 65_500])
            for boot_index, seconds in enumerate(
                START_OFFSETS[: 4 if host == "hub" else 2]
            ):
                monotonic_ts = 0
                for _ in range(120 if host == "hub" else 50):
                    seqnum += rng.choices(
                        [1, 2, 65_536, 65_535 - seqnum % 65_536 or 1], [30, 2, 1, 3]
                    )[0]
                    step = rng.choices(
                        [0, 1, 5, 30, 60, 61, 300, 301], [9, 9, 9, 3, 2, 1, 1, 0.3]
                    )[0]
                    seconds += step + rng.choices([0, -1, 2, -30], [40, 1, 1, 1])[0]
                    monotonic_ts += step * 1_000_000
                    row = make_journal_record(
                        seqnum,
                        seconds,
                        host=host,
                        seqnum_id=seqnum_id,
                        monotonic_ts=monotonic_ts,
                    )
                    row["boot_id"] = rng.choices(
                        [f"b{boot_index}", f"b-{boot_index}", None], [20, 1, 2]
                    )[0]
                    row["message"] = rng.choice(MESSAGES)
                    row["priority"] = rng.choice([None, -1, 0, 3, 3, 4, 6, 191])
                    row["syslog_identifier"] = rng.choice([None, "api", "db"])
                    row["systemd_unit"] = rng.choice(UNITS)
                    row["pid"] = rng.choice([None, 1, 2, 2, 2, 3])
                    row["transport"] = rng.choice(
                        [None, "audit", "stdout", "stdout", "stdout"]
                    )
                    row["fields"] = rng.choice(FIELDS + machine_ids)
                    rows.append(row)
    return rows


def _generate_cpu_rows(rng: Random) -> list[dict]:
    rows = []
    for host in HOSTS[:-1]:
        boots = [
            (f"b-{boot_index}", start)
            for boot_index, start in enumerate(
                START_OFFSETS[: 4 if host == "hub" else 2]
            )
        ]
        for boot_id, seconds in [*boots, ("-b0", START_OFFSETS[0])]:
            counters_by_cpu = {
                cpu: dict.fromkeys(CPU_COUNTER_COLUMNS, 2**33)
                for cpu in ("all", "0", "10", "2")
            }
            busy_pct = 90
            for _ in range(70):
                seconds += rng.choices(
                    [10, 15, 25, 60, 600, 601], [9, 3, 2, 9, 0.3, 0.3]
                )[0]
                busy_pct = (
                    rng.choice([0, 20, 89, 90, 100]) if rng.random() < 0.1 else busy_pct
                )
                for cpu, counters in counters_by_cpu.items():
                    load = (
                        busy_pct if cpu in ("all", "10") else rng.choice([busy_pct, 10])
                    )
                    if rng.random() < 0.95:
                        counters[
                            rng.choice(
                                ["user", "nice", "system", "irq", "soft_irq", "steal"]
                            )
                        ] += load
                        counters[rng.choice(["idle", "iowait"])] += 100 - load
                    if rng.random() < 0.04:
                        counters.update(
                            {
                                name: counters[name] - 500
                                for name in rng.sample(CPU_COUNTER_COLUMNS, 2)
                            }
                        )
                    if rng.random() < 0.95 and (cpu == "all" or host != "é"):
                        key = {
                            "host": host,
                            "boot_id": boot_id,
                            "cpu": cpu,
                            "file_id": len(rows) // 90,
                        }
                        rows.append(sample(seconds, **key, **counters))
    return rows


def _generate_journal_lines(rng: Random) -> list[tuple]:
    rows, arrival_seconds = [], 11.5 * 3600
    for line_id in sorted(rng.sample(range(2**50), 900)):
        host = rng.choice(["hub", "hub", "hub", *HOSTS])
        arrival_seconds += rng.choices([0, 10, 60, -70, 86_400], [9, 9, 1, 1, 0.02])[0]
        fields = {
            "__SEQNUM_ID": rng.choice([host, "shared"]),
            "__CURSOR": f"line {line_id}",
        }
        line = export_line(
            rng.randrange(65_500, 65_560),
            rng.choice([-1, 0, 3600]),
            **fields | rng.choice(LINE_OVERRIDES),
        )
        malformed_lines = [
            "",
            " \t\r",
            "null",
            "7",
            f"[{line}]",
            line[:-9],
            line + line,
            line + "] x",
            line[:-1] + ",}",
        ]
        well_formed_lines = [
            line,
            f" {line}\r",
            '{"PRIORITY":"1","dup":1,"dup":2,' + line[1:],
        ]
        rows.append(
            (
                line_id,
                host,
                at(arrival_seconds),
                rng.choice(
                    malformed_lines if rng.random() < 0.15 else well_formed_lines
                ),
            )
        )
    return rows


def _generate_cpu_snapshots(rng: Random, cpu_rows: list[dict]) -> list[tuple]:
    stats = {}
    for host in HOSTS:
        is_failing = False
        for tick in range(80):
            is_failing = not is_failing if rng.random() < 0.2 else is_failing
            for boot_id in rng.sample(
                ["r-1\n", "r-1", "r-1\n\n"], rng.choice([1, 1, 2])
            ):
                is_invalid = is_failing != (rng.random() < 0.1)
                stats[host, boot_id, at(tick * 600)] = rng.choice(
                    INVALID_STATS if is_invalid else VALID_STATS
                )
    for row in rng.sample([row for row in cpu_rows if row["cpu"] == "all"], 12):
        values = [row[name] + (rng.random() < 0.1) for name in CPU_COUNTER_COLUMNS]
        stats[row["host"], row["boot_id"] + "\n", row["ts"]] = "cpu " + " ".join(
            map(str, values)
        )
    return [(*key, stat) for key, stat in stats.items()]


def _generate_events(
    rng: Random, journal_rows: list[dict], cpu_rows: list[dict]
) -> list[tuple]:
    rows = []
    for event_no in sorted(rng.sample(range(2**50), 400)):
        source = rng.choice(["journal", "cpu", "memory"])
        memory_row = {
            "total_kb": "+8",
            "free_kb": "-3",
            "swap_kb": rng.choice(["0", "off", 4]),
        }
        fields = dict(
            {
                "journal": rng.choice(journal_rows),
                "cpu": rng.choice(cpu_rows),
                "memory": memory_row,
            }[source]
        )
        if rng.random() < 0.4:
            fields[rng.choice(sorted(fields))] = rng.choice(
                [None, "7", 7, 7.0, 2**63, 1e20, "soon"]
            )
        payload = json.dumps(fields, default=lambda ts: ts.isoformat())
        rows.append(
            (
                event_no,
                rng.choice(HOSTS[:3]),
                rng.choices(
                    [source, source.upper(), f"{source} ", "cpu", None, ""],
                    [20, 1, 1, 1, 1, 1],
                )[0],
                at(rng.choice([0, 1, 3600])),
                rng.choices(
                    [payload, payload[:-3], payload + "x", None, "null"],
                    [20, 1, 1, 1, 1],
                )[0],
            )
        )
    return rows


def _generate_lake_files(rng: Random) -> list[tuple]:
    partition_dirs = [
        f"source=cpu/date=2025-03-10/hour={hour}" for hour in (12, 11)
    ] + ["source=x/date=0000-99-99/hour=77"]
    file_names = ["a.parquet", "a.parquet", "a\n.parquet", "a.parquet.tmp"]
    file_names += [".parquet", "a/b.parquet", "a.parquet\n", "a.PARQUET"]
    return [
        (
            file_id,
            rng.choice(HOSTS),
            f"{rng.choice(partition_dirs)}/{rng.choice(file_names)}",
            rng.choice([0, 8191, 8192]),
            NOON + timedelta(minutes=file_id),
        )
        for file_id in range(5, 80)
    ]
