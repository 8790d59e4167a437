"""Extend a sample warehouse with synthetic rows that cover the edge cases of every rule."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkmill.sources.tables import SCHEMAS
from tests.builders import (
    START,
    SUFFIX_LINES,
    arrow_table,
    document,
    link,
    page,
    record,
    warc_record,
    wat_bytes,
)

HOSTS = [
    *(
        "odd.test",
        "ODD.test.",
        "www.odd.test:",
        "u@blog.odd.test:80",
        "other.co.test",
        "co.test",
    ),
    *(
        "a.zone.test",
        "b.a.zone.test",
        "city.zone.test",
        "10.0.0.1",
        "[::1]",
        "localhost",
        ".",
    ),
    *("dots..test", "it's ü.test", "bad.test:port", "a@b@c.test", ""),
]
PATHS = ["", "/links", "?RESOURCES#top", "/p#links", "/links "]
TEXTS = [
    None,
    "",
    " ",
    7,
    True,
    "Odd\tOne",
    "odd one",
    "www.x",
    "\x00odd\x85",
    "🔗",
    "～",
    "a\\b",
]
MALFORMED_LINKS = [None, "text", 3, [], {}, link(None), link(5), link("/relative")]
COUNTS = ["1", "+7", "009", "-3", "0", "2147483647", "2147483648", "1e1", " 1", ""]
KEYS = [
    "",
    " ",
    "odd  one odd one",
    '"odd',
    "🔗",
    "h.test\todd",
    "H.test\todd",
    "\todd",
    "h\ta\tb",
]


def write_edge_case_warehouse(sample_dir: str, output_dir: Path) -> str:
    rows_by_table = _edge_case_rows(random.Random(11))
    for name, schema in SCHEMAS.items():
        edge_cases = arrow_table(schema, rows_by_table.get(name, []))
        sample = pq.read_table(f"{sample_dir}/{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _edge_case_rows(rng: random.Random) -> dict[str, list]:
    def make_url() -> str:
        return (
            rng.choice(["http://"] * 6 + ["FTP://"])
            + rng.choice(HOSTS)
            + rng.choice(PATHS)
        )

    def make_link():
        rel = rng.choice([None, "nofollow", "a\nNOFOLLOW", "nofollow,x"])
        return link(make_url(), rng.choice(TEXTS), rel=rel)

    def make_fetch() -> dict:
        return page(
            make_url(),
            [make_link() for _ in range(rng.randrange(14))]
            + rng.sample(MALFORMED_LINKS, 1),
            status=rng.choice(["200", "200", "301", "302", "404", "20", None]),
            location=rng.choice([make_url(), make_url(), "/relative", None]),
            segment=rng.choice(["7.4", "7.40"]),
            release=rng.choice(["ODD-1", "ODD-3"]),
            minute=rng.randrange(4),
        )

    def make_line_rows(values) -> list[tuple]:
        return [(rng.choice(["7.4", "7.40"]), "part-0", value) for value in values]

    fetches = [make_fetch() for _ in range(400)]
    malformed_bodies = [
        None,
        "[]",
        "{}",
        document("http://odd.test/") + "}",
        document(" ", kind=None),
    ]
    non_page_records = [
        record(body, release="ODD-2", segment="7.5") for body in malformed_bodies
    ]
    count_lines = [f"{key}\t{count}" for key in KEYS for count in COUNTS] + KEYS
    valid_wat = wat_bytes(
        *(fetch["body"] for fetch in fetches[:60]), warc_record("inner").decode(), ""
    )
    files = {
        "7.4/wat/a": valid_wat,
        "7.4/wat/b": valid_wat[:-1],
        "7.4/wat/c": b"",
        "7.40/wat/a": valid_wat,
    }
    segment_paths = ["7.4/", "7.40/", "7.5/", "7.4/wat/", "7.6/", "/"]
    return {
        "wat_records": fetches + fetches[:40] + non_page_records,
        "wat_files": [
            (f"crawl-data/ODD-1/segments/{name}.wat.gz", START, content)
            for name, content in files.items()
        ],
        "anchor_lines": make_line_rows(count_lines * 2),
        "host_anchor_lines": make_line_rows(count_lines * 2),
        "link_page_lines": make_line_rows(make_url() for _ in range(60)),
        "manifest_lines": [
            ("ODD-1", f"crawl-data/ODD-1/segments/{suffix}")
            for suffix in (
                "7.4/warc/f.warc.gz",
                "7.4/warc/warc.warc.gz",
                "7.4/warc/.warc.gz",
                "",
            )
        ],
        "suffix_rules": list(enumerate(SUFFIX_LINES, 10_000)),
        "segment_list": list(
            enumerate(
                (
                    f"{prefix}/segments/{suffix}"
                    for prefix in ("x", "y")
                    for suffix in segment_paths
                ),
                10_000,
            )
        ),
        "segment_status": [
            (segment, mode, "failed", None, START + timedelta(hours=hours))
            for segment, mode, hours in [("7.40", "link", 0)] * 2
            + [("7.5", "anchor", 1)]
        ],
    }
