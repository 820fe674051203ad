"""Long rule tables against trying every rule with Python's own matcher."""

from __future__ import annotations

import random
import re

import pytest

from spendlens.operators import classify, rule_index


@pytest.mark.parametrize(
    ("pattern", "texts"),
    [
        (r"uber\s?eats", {"uber"}), ("shell|exxon", {"shell", "exxon"}), (r"colou?r", {"colo"}), (r"(?:net|hulu)flix", {"flix"}),
        (r"\bstar\b(?!bucks)", {"star"}), (r"(toys)+ ?r", {"toys"}), ("a.c", None), ("shell|b", None), ("[abc]{4}", None), ("Straße", {"strasse"}),
        ("x?", None), ("(", None), ("", None),
    ],
)
def test_fixed_texts(pattern, texts):
    assert rule_index.fixed_texts(pattern) == texts


def test_thousands_of_rules_equal_pythons_matcher(spark):
    draw = random.Random(4)
    names = ["".join(draw.choices("abcdeé", k=draw.randint(4, 8))) for _ in range(6000)]
    shapes = ["{0}", r"\b{0}\b", "{0}|{1}", r"{0}\s?{2}", "{0}(?!{2})", "{3}?{0}", r"\w{3}{0} ", "(?:{0}|{1})s", "[{0}]{{9}}", "^{2}.{{2}}$"]
    rules = []
    for i, name in enumerate(names):
        pattern = shapes[i % 8] if i % 500 else shapes[8 + i // 500 % 2]
        rules.append((i + 1, pattern.format(name, draw.choice(names), name[:2], name[0]), f"C{i % 7}", "Necessary"))
    lines = [" ".join(draw.choice(names).upper() if draw.random() < 0.5 else draw.choice(names) for _ in range(2)) for _ in range(300)]
    lines += [None, "", "zz", lines[0], "abzz"]
    compiled = [(re.compile(r[1], re.IGNORECASE), r) for r in rules]
    expected = []
    for line in lines:
        hit = next((r for p, r in compiled if line is not None and p.search(line)), (None, "", "Unclassified", "Uncategorized"))
        expected.append((line, hit[0], *hit[2:]))
    statements = spark.createDataFrame([(line,) for line in lines], "description string")
    found = classify.with_rule_match(statements, rules).select("description", "_rule.*").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert len({e[1] for e in expected}) > 100
