"""Small made-up documents with odd rows, for all operators on texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, `__key` string, repeated int"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: words of two invented languages, copies, shared passages, blank, periodic and long ones."""
    draw = random.Random(7)
    word = lambda parts: "".join(draw.choices(parts, k=draw.randint(1, 3)))
    line = lambda parts, n: " ".join(word(parts) for _ in range(n))
    north, south = ["sk", "jor", "nd", "ug", "ty", "ørn"], ["la", "mo", "ri", "ñe", "o", "ca"]
    passage = line(north, 110)
    out: dict[int, str | None] = {i: line(north if i % 2 else south, draw.randint(20, 200)) for i in range(40)}
    out |= {40 + i: f"{line(south, 30)}\n{passage}\t{line(south, 5 + i)}" for i in range(4)}
    out |= {50: out[3], 51: out[3], 52: None, 53: "", 54: " \n\t ", 55: "the same words " * 60, 56: "é", 57: "12 34 !?", 58: "x" * 900}
    out[59] = line(north, 20_000)
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if t is None else "north" if i % 2 else "south", f"s{i % 3}" if i % 7 else None, "extra", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
