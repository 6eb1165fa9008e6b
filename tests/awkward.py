"""Handwritten edge-case rows for every table. All data, including malformed text, is synthetic."""

from datetime import datetime, timedelta
from itertools import product
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellframe.sources.tables import SCHEMAS, table_path

INT64_MAX = 2**63 - 1

MATRICES = {
    -5: [[0.125, 0.375, 1.015], [-0.5, 255.5, 256.0]],
    1: [[nan, inf, -inf], [20.0, 0.0, -0.0]],
    2: [[1.0, None], [None, 4.0], [5.0, 6.0]],
    3: [[7.0]],
    4: [[1.0, -1.0, 0.0]],
    5: [[4.0], [None], [4.0]],
    6: [[None, None], [None, 9.0]],
    7: [[None]],
    8: [[2.0**63, 800.0]],
    9: [[0.0, 0.0], [1.0, 3.0]],
    10: [
        [1.0, 0.1, 2.0],
        [2.0, 0.1, 4.0],
        [3.0, 0.1, 6.0],
        [5.0, 0.1, 10.0],
        [8.0, 0.1, 16.0],
    ],
    11: [[-(2.0**63)]],
    INT64_MAX: [[3.0], [5.5], [7.0], [11.0], [17.0]],
}

LITERALS = [
    *(
        "[1, 2, 30]",
        " [ [8 , -1],\n[0,\t6] ]\r\n",
        "[[[1],[2]],[[3],[4]]]",
        "[-0, 4]",
        "[3, 3.0]",
    ),
    *(
        "[1e2, 2.5E-5, -0.0, 1e999]",
        "[999999999999999999]",
        "[12345678901234567890123]",
    ),
    *map(
        str,
        (
            [INT64_MAX, -INT64_MAX - 1],
            [INT64_MAX + 1],
            [2 * INT64_MAX + 1],
            [INT64_MAX + 1, 7],
            [-INT64_MAX - 2],
            [2**64, 0.5],
        ),
    ),
    *(
        f"[true, {INT64_MAX + 1}]",
        f'["a", {2**64}]',
        f'["{2**64}"]',
        f"[0.{2**64}, {2**64}e0]",
    ),
    *("[" * 1100 + "]" * 1100, "[" * 1100 + "]" * 1099, f"[[{'7' * 1100}], []]"),
    *(
        "[]",
        "[[],[]]",
        "[[[]],[[]]]",
        "[true, false]",
        "[true, 2]",
        '[1, "2", false, 2.50]',
    ),
    *(
        '["]", "[,", "a\\"b", "\\\\", "\\u00e9\\n\\/", "\\ud83c\\udf31", "", " null ", "1e3"]',
    ),
    *(
        "[[1,2],[3]]",
        "[1,[2]]",
        "[[1],2]",
        "[[],[1]]",
        "[[],[[]]]",
        "[[[1,2]],[[1],[2]]]",
    ),
    *(
        "[null]",
        '[{"a": 1, "a": [2]}]',
        "[{}]",
        "[[[[1]]]]",
        "[1,[2,[3,[]]]]",
        "[[1],[null,2]]",
    ),
    *(
        None,
        "",
        "41",
        '"[1]"',
        '{"v": [6]}',
        "[1",
        "[1]]",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1],0]",
    ),
    *(
        "[1,]",
        "[,1]",
        "[4 8]",
        "[01]",
        "[1.]",
        "[.5]",
        "[+1]",
        "[- 1]",
        "[1e]",
        "[NaN]",
        "[True]",
    ),
    *(
        "['a']",
        '["a\nb"]',
        '["\\x"]',
        '["a" "b"]',
        "[tr ue]",
        "[truefalse]",
        "[{1: 2}]",
        "[I]",
    ),
    *(
        "[1:2]",
        "[1}",
        "[٣]",
        "[1, 2]",
        '["' + "ab\\n" * 20000 + '"]',
        str(list(range(20000))),
    ),
]

TRIANGLE = [[0.0, 0.0], [1.0, 2.0], [2.0, 0.0], [0.0, 0.0]]
UNCLOSED = [[1.0, 1.0], [1.0, 5.0], [4.0, 1.0], [99.0, -99.0]]
BOW_TIE = [[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0], [0.0, 0.0]]
INVALID_OUTLINES = [
    None,
    [],
    [None],
    [[], []],
    TRIANGLE[:3],
    [[1.0, 2.0, 3.0]] * 4,
    *(
        [*TRIANGLE[:3], last_vertex]
        for last_vertex in (None, [1.0], [None, 1.0], [nan, 1.0], [1.0, -inf])
    ),
]


def at(hours):
    return datetime(2026, 1, 1, 22, 59, 59, 999999) + timedelta(hours=hours)


def figure(image_id, foreground_pixels, label):
    return (
        image_id,
        "mask",
        8,
        16,
        1,
        [300 if k in foreground_pixels else 0 for k in range(128)],
        label,
    )


TABLE_ROWS = {
    "matrix_cells": [
        (key, i0, i1, v)
        for key, matrix in MATRICES.items()
        for i0, row in enumerate(matrix)
        for i1, v in enumerate(row)
    ],
    "matrix_pairs": [
        (pair_id, *operands)
        for pair_id, operands in enumerate(
            product([*MATRICES, 404], [*MATRICES, None, 3])
        )
    ],
    "cell_updates": [
        (1, 2, 0, 1, 10.0, at(0)),
        (2, 2, -3, -1, 11.0, at(0)),
        (3, 2, 0, 1, 12.0, at(-1)),
        (4, 2, -1, 0, nan, at(0)),
        (5, 2, -4, 0, 1.0, at(0)),
        (6, 2, 3, 0, 1.0, at(0)),
        (7, 2, None, 0, 1.0, at(0)),
        (8, 2, 0, 1, None, at(9)),
        (9, 7, 0, 0, 1.0, at(0)),
        (10, 3, -INT64_MAX - 1, INT64_MAX, 1.0, at(0)),
    ],
    "array_literals": list(enumerate(LITERALS)),
    "polygon_frames": [
        *[
            (1, 0, TRIANGLE),
            (1, 1, UNCLOSED),
            (1, 3, TRIANGLE),
            (1, 4, None),
            (1, 5, UNCLOSED),
        ],
        *[(2, 7, TRIANGLE), (2, 8, BOW_TIE), (3, 2**40, BOW_TIE)],
        *((4, t, vertices) for t, vertices in enumerate(INVALID_OUTLINES)),
    ],
    "images": [
        (1, "mask", 1, 3, 1, [0, 1, 2], "unlabelled"),
        (2, "gray", 1, 3, 1, [255, 0, 9], None),
        (3, "rgb", 3, 3, 3, list(range(27)), None),
        (4, None, 1, 1, 2, [5, 6], "ring"),
        (5, "mask", 0, 3, 1, [], None),
        (6, "mask", None, 1, 1, [1], None),
        (7, "mask", -1, -1, 1, [1], None),
        (8, "mask", 1, 2, 1, [1, None], None),
        (9, "mask", 1, 2, 1, [1], None),
        (10, "mask", 1, 1, 1, None, None),
        (11, "mask", 1, 1, 1, [-1], None),
        (12, "rgb", 2**31 - 1, 2**31 - 1, 2**31 - 1, [1], None),
        (13, "gray", 1, 3, 1, [215, 41, 9], None),
        (14, "rgb", 3, 3, 3, [99, 99, *range(25)], None),
        figure(20, range(10), "ring"),
        figure(21, range(10), "ring"),
        figure(22, range(11), None),
        figure(23, range(90, 120), "Ring"),
        figure(24, [], ""),
    ],
    "embeddings": [
        (1, [0.5, None, nan, inf], None),
        (2, [0.5, 0.3], None),
        (3, [], 1),
        (4, None, 1),
        (5, [-inf, 0.25, 1.0], 1),
    ],
    "students": [
        (1, "Ana Luz", 27, "arte", None, "GATO", ["a", None], ["a"], None),
        (
            2,
            "Ana Luz",
            27,
            None,
            -3,
            " gato",
            [],
            None,
            {"farewell": None, "nicknames": []},
        ),
        (
            3,
            "ana luz",
            27,
            "",
            5,
            "Fox",
            [],
            [],
            {"farewell": "{x} %s", "nicknames": [None]},
        ),
        (
            4,
            None,
            None,
            "arte",
            None,
            None,
            None,
            [],
            {"farewell": "", "nicknames": None},
        ),
        (
            5,
            None,
            None,
            None,
            0,
            "",
            None,
            None,
            {"farewell": "adiós", "nicknames": ["", "b"]},
        ),
        (6, " Ana", 26, None, None, "ＧＡＴＯ", None, None, None),
        (7, "", None, None, None, "perro", None, None, None),
        (INT64_MAX, "Ana\tLuz Mar y", 99, None, None, "gató", None, None, None),
    ],
    "study_log": [
        (3, 1, at(0), None),
        (2, 1, at(0), -4),
        (1, 1, at(5), 0),
        (4, 2, at(0), 2**40),
        (5, 404, at(0), None),
    ],
    "enrolments": [
        (1, "A", 1, "Ana Luz", 27, 150200.0, at(2)),
        (2, "A", 1, "Ana Luz", 27, 0.0, at(2)),
        (3, "A", None, None, None, -1.0, at(1)),
        (4, "A", 2, "Ana Luz ", 27, inf, at(3)),
        (5, "a", 404, "", None, nan, at(0)),
        (6, "", 1, None, 27, None, at(0)),
        (7, "A", 404, " ANA", None, 10.0, at(4)),
        (8, "A", None, "ANA LUZ", None, 10.0, at(4)),
        (9, "A", 2, " Ana", None, 30.0, at(4)),
    ],
    "order_log": [
        (9, 1, at(0), "work", "doble"),
        (2, 1, at(1), "set", "capuchino"),
        (1, 1, at(1), "work", None),
        (3, 1, at(2), "set", "moka"),
        (4, 1, at(3), "work", None),
        (5, 1, at(4), "delete", "expreso"),
        (6, 1, at(5), "set", "Doble"),
        (7, 1, at(6), "work", None),
        (10, 2, at(0), None, "moka"),
        (11, 2, at(1), "SET", "doble"),
        (12, 3, at(0), "set", None),
        (13, 3, at(1), "set", "cortado "),
        (20, 4, at(0), "delete", None),
        (21, 4, at(2), "work", None),
        (22, 4, at(3), "work", None),
    ],
    "temperatures": [
        *[(1, 1, at(1), 0.0, "C"), (2, 1, at(1), 32.0, "F"), (3, 1, at(2), 10.0, "K")],
        *[
            (4, 1, at(2), 0.0, "K"),
            (5, 1, at(2), 1.0, "X"),
            (6, 2, at(0), -273.15, "C"),
        ],
        *[
            (7, 2, at(0), -459.67, "F"),
            (8, 2, at(0), nan, "C"),
            (9, 2, at(0), inf, "K"),
        ],
        *[
            (10, 2, at(0), None, "C"),
            (11, 2, at(0), 5.0, None),
            (12, 2, at(0), 5.0, "c"),
        ],
        *[
            (13, 4, at(3), 20.0, "K"),
            (14, 4, at(3), 30.0, "K"),
            (15, 4, at(7), 40.0, "K"),
        ],
    ],
    "value_lists": [
        (1, ["1", "-2.5", "007", "0.00"], [0, -3, 2, 2, -1, 0]),
        (
            2,
            ["-0", None, "", " 8", "8\n", "1e3", "1.", ".5", "٣", "NaN", "+1", "4"],
            [-1, 1, 0],
        ),
        (3, ["5"], [0, None, 0]),
        (4, ["5"], [-1, INT64_MAX, -INT64_MAX - 1, 2**32, -2, 1]),
        (5, None, [0, -1]),
        (6, [], []),
        (7, ["2", "4"], None),
        (8, ["2", "4"], [1, 0]),
    ],
}

TABLES_WITH_UNIQUE_KEYS = {
    "matrix_pairs",
    "images",
    "embeddings",
    "students",
    "value_lists",
}


def build_arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_edge_case_tables(output_dir):
    """Write all tables as Parquet, duplicating every other row in tables without unique keys."""
    for table_name, rows in TABLE_ROWS.items():
        duplicates = [] if table_name in TABLES_WITH_UNIQUE_KEYS else rows[::2]
        pq.write_table(
            build_arrow_table(table_name, rows[::-1] + duplicates),
            table_path(output_dir, table_name),
        )
