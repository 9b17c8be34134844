"""Builders for small edge-case test tables. All data, including the malformed lines, is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from propensity.schema import EXPORT_FIELDS, MONTHS, SESSIONS

MODELS = ("linear_terms", "tree_nodes")

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 1, 22, 30)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "N/A",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf\r",
    "it's \\ ${x}",
    "Ünï 😀",
    "￮",
    "a=b",
    "#x",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}
_VALID_LINE = (
    "1,7,2,30.5,0,0,12,400.25,0.01,0.02,0,0,Mar,2,1,3,4,New_Visitor,FALSE,TRUE"
)


def write(folder: Path, tables: dict[str, pa.Table]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_modified_source(source: str, folder: Path, column: str, transform) -> str:
    """Write a copy of the sessions table with ``column`` set to ``transform(sessions)`` and return its folder."""
    table = pq.read_table(f"{source}/web_sessions.parquet")
    values = pa.array(
        np.asarray(transform(table.to_pandas())), table[column].type, from_pandas=True
    )
    return write(
        folder,
        {"web_sessions": table.drop_columns(column).append_column(column, values)},
    )


def build_tables() -> dict[str, pa.Table]:
    return {
        "web_sessions": make_sessions(),
        "export_lines": export_lines(),
        "model_scores": model_scores(),
        "fold_scores": fold_scores(),
        "session_picks": session_picks(),
        "linear_terms": linear_terms(),
        "tree_nodes": tree_nodes(),
    }


def _make_table(rows: list, **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ],
        pa.schema(column_types),
    )


def _random_choice(rng: np.random.Generator, values: list):
    return values[rng.integers(len(values))]


def _make_session(rng: np.random.Generator, session_id: int) -> dict:
    page_counts = [int(rng.poisson(mean)) for mean in (1.5, 0.5, rng.exponential(25))]
    durations = [round(count * rng.exponential(30), 2) for count in page_counts]
    page_value = round(rng.exponential(25), 3) if rng.random() < 0.3 else 0.0
    exit_rate = round(rng.uniform(0, 0.2), 4)
    numeric_values = [
        page_counts[0],
        durations[0],
        page_counts[1],
        durations[1],
        page_counts[2],
        durations[2],
        exit_rate * rng.random(),
        exit_rate,
        page_value,
    ]
    category_codes = [
        _random_choice(rng, values)
        for values in ([1, 2, 2, 10], [-1, 2, 2, 3, 101], [1, 2, 3], [1, 2, 9, 10, 11])
    ]
    visitor_type = _random_choice(rng, ["Returning_Visitor"] * 3 + ["New_Visitor"])
    predictors = [
        *numeric_values,
        _random_choice(rng, [0.0] * 8 + [0.2, 0.6, 1.0]),
        _random_choice(rng, MONTHS[:-1]),
        *category_codes,
        visitor_type,
        rng.random() < 0.3,
    ]
    purchased = rng.random() < 1 / (
        1 + np.exp(1.2 - 0.07 * page_value + 9 * exit_rate - 0.01 * page_counts[2])
    )
    return dict(
        zip(
            EXPORT_FIELDS,
            [
                session_id,
                _random_choice(rng, [7, int(rng.integers(60))]),
                *predictors,
                bool(purchased),
            ],
        )
    )


def make_sessions(num_rows: int = 2400) -> pa.Table:
    """Build skewed sessions: half belong to one shop, a third share the same predictors, and one declared month is unused."""
    rng = np.random.default_rng(5)
    edge_cases = [
        (name, None) for name in (*SESSIONS.predictors, "ended_at", "weights")
    ]
    edge_cases += [
        (name, value)
        for name, dtype in EXPORT_FIELDS.items()
        if dtype == "double"
        for value in (NAN, INF, -INF, -0.0)
    ]
    edge_cases += [
        ("weights", value) for value in (NAN, INF, -INF, 0.0, 0.1, -0.5, -0.5)
    ]
    edge_cases += [
        ("administrative_duration", value) for value in (-1.0, -7.5, -0.25)
    ] + [("product_related_duration", 3e6)]
    edge_cases += [("month_name", month) for month in ("Jan", "Jun", "nov", "May ", "")]
    edge_cases += [("visitor_type", text) for text in EDGE_CASE_TEXTS] + [
        ("revenue", None)
    ] * 90
    rows, template_session = [], _make_session(rng, 0)
    for index in range(num_rows):
        row = _make_session(rng, 3 * index - 20)
        if index % 3 == 0:
            row.update(
                {name: template_session[name] for name in SESSIONS.predictors},
                revenue=rng.random() < 0.05,
            )
        row.update(
            ended_at=START_TIME + timedelta(minutes=7 * index),
            weights=_random_choice(rng, [1.0, 1.0, round(rng.random(), 3)]),
        )
        rows.append(row)
    for index, (name, value) in zip(rng.permutation(num_rows), edge_cases):
        rows[index][name] = value
    rows[-1].update(
        shop_id=999,
        product_related_duration=None,
        weights=None,
        ended_at=datetime(2025, 12, 31),
    )
    column_types = {name: _ARROW_TYPES[dtype] for name, dtype in EXPORT_FIELDS.items()}
    column_order = [
        "session_id",
        "shop_id",
        "ended_at",
        *SESSIONS.predictors,
        "weights",
        "revenue",
    ]
    return _make_table(
        rows, ended_at=pa.timestamp("us"), weights=pa.float64(), **column_types
    ).select(column_order)


def make_export_line(**overrides: str) -> str:
    """Build a CSV export line from valid defaults, overriding the given fields with raw text."""
    return ",".join(
        {**dict(zip(EXPORT_FIELDS, _VALID_LINE.split(","))), **overrides}.values()
    )


def make_line_table(lines_by_file: dict[str, list[str | None]]) -> pa.Table:
    numbered_lines = [
        (file_name, line_no, START_TIME, line)
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows = [(2 * index, *row) for index, row in enumerate(numbered_lines)]
    return _make_table(
        rows,
        line_id=pa.int64(),
        file_name=pa.string(),
        line_no=pa.int32(),
        received_at=pa.timestamp("us"),
        raw_line=pa.string(),
    )


def export_lines() -> pa.Table:
    rng = np.random.default_rng(6)
    header = ",".join(EXPORT_FIELDS)
    valid_lines = [
        ",".join(map(str, _make_session(rng, int(rng.integers(6000, 9000))).values()))
        for _ in range(1500)
    ]
    raw_values_by_field = {
        "session_id": [
            "",
            "N/A",
            '""',
            "9223372036854775807",
            "9223372036854775808",
            "-0",
            "007",
            "﻿1",
            '"5"',
        ],
        "administrative": [
            "1.0",
            "+1",
            " 1",
            "1 ",
            "2147483647",
            "2147483648",
            "-2147483648",
            "NA",
            "١",
            '"N/A"',
            "1\n",
        ],
        "exit_rates": [
            "5e-04",
            "1E+2",
            "5.",
            ".5",
            ".",
            "1e",
            "NaN",
            "Infinity",
            "1e999",
            '"0,5"',
            "1d",
            "0x1p3",
            "-3.25",
        ],
        "month_name": ["Jun", '"Nov"', " Nov", "N/A"],
        "visitor_type": [
            '"a, ""b"""',
            '""""',
            '"open',
            'mid"dle',
            '"closed"late',
            '","',
            '"' + 'x"",' * 30_000 + '"',
            "n/a",
        ],
        "revenue": [
            "true",
            "fAlSe",
            '"TRUE"',
            "1",
            "T",
            "sí",
            "",
            "TRUE\r",
            "TRUE\r\r",
            '""\r',
        ],
    }
    edge_case_lines = [
        make_export_line(**{"session_id": str(100 + 3 * index), name: text})
        for index, (name, text) in enumerate(
            (field, value)
            for field in raw_values_by_field
            for value in raw_values_by_field[field]
        )
    ]
    malformed_lines = [
        None,
        "",
        "\r",
        " ",
        header,
        make_export_line()[:30],
        make_export_line() + make_export_line(),
        make_export_line() + ",",
        make_export_line().replace(",", ";"),
        "," * 19,
    ]
    malformed_lines.append(
        make_export_line(session_id="N/A", shop_id="x", weekend="maybe")
    )
    duplicate_key_lines = [
        make_export_line(),
        make_export_line(),
        make_export_line(page_values="9"),
        make_export_line(session_id="4"),
        make_export_line(session_id="4", revenue="N/A"),
    ]
    lines_by_file = {
        "a.csv": [header, *valid_lines],
        "b.csv": [
            "﻿" + header,
            *edge_case_lines,
            *malformed_lines,
            *duplicate_key_lines,
        ],
        "only header.csv": [header],
        "no header.csv": [
            make_export_line(session_id="55"),
            make_export_line(
                session_id="56", browser="", weekend="1", page_values="2.5"
            ),
        ],
    }
    return make_line_table(lines_by_file).take(
        rng.permutation(sum(map(len, lines_by_file.values())))
    )


def model_scores() -> pa.Table:
    """Build continuous, heavily tied and near-equal scores, with duplicates and models missing a split or class."""
    rng = np.random.default_rng(7)
    all_splits = ["train", "validation", "test"]
    model_specs = {
        "logistic": (all_splits, lambda label: rng.beta(1 + label, 4)),
        "tree": (
            all_splits,
            lambda label: _random_choice(
                rng, [0.01, 0.01, 0.5, 0.8, 0.0 + label, -0.0]
            ),
        ),
        "forest": (
            ["validation", "test"],
            lambda label: rng.binomial(100, 0.2 + 0.1 * label) / 100,
        ),
        "Tree": (
            ["train", "test"],
            lambda label: _random_choice(
                rng, [0.5, 0.5, 0.5 + 1e-9 * rng.normal(label)]
            ),
        ),
        "timid": (all_splits, lambda label: 0.04 * rng.random()),
    }
    rows = []
    for name, (splits, sample_score) in model_specs.items():
        labels = (rng.random(900) < 0.25).astype(int).tolist()
        rows += [
            [name, _random_choice(rng, splits), sample_score(label), label]
            for label in labels
        ]
    rows += [
        ["pilot", split, score, 0]
        for split in ("validation", "test")
        for score in (0.05, 0.3, 1.0)
    ]
    rows += [
        [name, "test", score, 1]
        for name in ("logistic", "void")
        for score in (None, NAN, INF, -0.1, 1.5)
    ]
    rows += [["logistic", "train", 0.7, label] for label in (None, -1, 2)]
    log_rows = [
        (
            index,
            name,
            split,
            index % 500,
            _random_choice(rng, [7, int(rng.integers(40))]),
            START_TIME + timedelta(hours=index % 90),
            score,
            label,
        )
        for index, (name, split, score, label) in enumerate(rows)
    ]
    return _make_table(
        log_rows + log_rows[::17] + log_rows[:1] * 1500,
        score_id=pa.int64(),
        model_name=pa.string(),
        split_name=pa.string(),
        session_id=pa.int64(),
        shop_id=pa.int64(),
        scored_at=pa.timestamp("us"),
        score=pa.float64(),
        label=pa.int32(),
    )


def fold_scores() -> pa.Table:
    rng, rows = np.random.default_rng(8), []
    for session_id in range(400):
        for alpha_tenths in (0, 4, 10):
            fold = session_id % 5 + 1
            label = int(
                rng.random() < 0.3
                and (alpha_tenths < 10 or fold == 1)
                and (alpha_tenths, fold) != (4, 5)
            )
            noise = rng.normal(label)
            scores = [
                round(1 / (1 + np.exp(1 - noise - rng.normal(0, step / 10))), 2)
                for step in range(20)
            ] + [0.2] * 5
            scores = _random_choice(
                rng,
                [scores] * 20
                + [None, [], scores[:7], [None, NAN, 1.2, *scores[3:]], [*scores, 0.9]],
            )
            weight = _random_choice(
                rng, [1.0] * 8 + [rng.random(), 0.0, None, NAN, -1.0, INF]
            )
            rows.append(
                (
                    session_id,
                    alpha_tenths,
                    fold,
                    weight,
                    _random_choice(rng, [label] * 30 + [None, -1]),
                    scores,
                )
            )
    return _make_table(
        rows + rows[::9],
        session_id=pa.int64(),
        alpha_tenths=pa.int32(),
        fold=pa.int32(),
        weights=pa.float64(),
        label=pa.int32(),
        scores=pa.list_(pa.float64()),
    )


def session_picks() -> pa.Table:
    rows = [
        ("holdout", session_id)
        for session_id in (*range(0, 900, 2), None, None, *[4] * 300)
    ]
    rows += [
        ("audit", 1),
        ("Audit", 1),
        ("audit", 7),
        ("Holdout", 13),
        ("retired", 10**12),
        ("retired", None),
    ]
    return _make_table(rows, list_name=pa.string(), session_id=pa.int64())


def linear_terms() -> pa.Table:
    rng = np.random.default_rng(9)
    levels_by_feature = {
        "month_name": MONTHS,
        "operating_systems": [1, 2, 10],
        "browser": [-1, 2, 3, 101],
        "region_code": [1, 2, 3],
        "traffic_type": [1, 2, 9, 10, 11],
        "visitor_type": [
            "Returning_Visitor",
            "New_Visitor",
            *EDGE_CASE_TEXTS[::2],
            "it's \\ ${x}",
        ],
        "weekend": [0, 1],
    }
    terms = [
        f"{name}={level}"
        for name, levels in levels_by_feature.items()
        for level in levels
    ]
    rows = [
        ("full_logit", term, rng.normal(0, 0.3))
        for term in ("intercept", *terms, "no_such_column")
    ]
    rows += [("full_logit", name, -0.001) for name in SESSIONS.numeric]
    rows += [("sparse_net", term, -0.3) for term in terms if term != "browser=101"] + [
        ("sparse_net", "page_values", 0.05)
    ]
    rows_with_ids = [(index, *row) for index, row in enumerate(rows)]
    return _make_table(
        rows_with_ids,
        term_id=pa.int64(),
        model_name=pa.string(),
        term=pa.string(),
        coefficient=pa.float64(),
    )


def tree_nodes() -> pa.Table:
    """Build random trees in which some splits lack a threshold or levels and some leaves have child nodes."""
    rng, rows = np.random.default_rng(10), []
    cuts_by_feature = {
        "page_values": [0.0, 5.0, 12.0, 30.0],
        "product_related": [10.0, 38.0],
        "exit_rates": [0.05, 0.1],
        "special_day": [0.6],
    }
    left_levels_by_feature = {
        "month_name": ["Mar", "Nov", "Jul"],
        "browser": ["2", "77"],
        "visitor_type": ["New_Visitor", *EDGE_CASE_TEXTS[4:11]],
        "weekend": ["1"],
    }
    valid_splits = [
        (name, cut, None) for name in cuts_by_feature for cut in cuts_by_feature[name]
    ] + [(name, None, levels) for name, levels in left_levels_by_feature.items()]
    malformed_splits = [
        ("page_values", None, None),
        ("browser", None, None),
        ("browser", None, []),
        (None, 3.0, None),
    ]

    def add_subtree(
        model_name: str, tree_no: int, node_no: int, node_no_limit: int
    ) -> None:
        is_internal = node_no < node_no_limit and (node_no < 4 or rng.random() < 0.85)
        split = (
            _random_choice(rng, valid_splits * 2 + malformed_splits * (node_no > 3))
            if is_internal
            else (None, None, None)
        )
        rows.append(
            (
                len(rows),
                model_name,
                tree_no,
                node_no,
                *split,
                _random_choice(rng, [0.5, *rng.random(4)]),
            )
        )
        for child_no in (2 * node_no, 2 * node_no + 1) * is_internal:
            add_subtree(model_name, tree_no, child_no, node_no_limit)

    add_subtree("single_tree", 1, 1, 128)
    for tree_no, node_no_limit in enumerate([32] * 9 + [1], 1):
        add_subtree("voting_forest", tree_no, 1, node_no_limit)
    return _make_table(
        rows,
        node_id=pa.int64(),
        model_name=pa.string(),
        tree_no=pa.int32(),
        node_no=pa.int64(),
        feature=pa.string(),
        cut=pa.float64(),
        left_levels=pa.list_(pa.string()),
        node_score=pa.float64(),
    )
