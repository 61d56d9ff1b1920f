"""Text counts as JSON only as a whole."""

import pytest

from hearthlog.functions import json as J

# Lines made up for the test, some deliberately corrupted.
LINES = [
    ('{"a":1}', '{"a":1}'),
    (' {"a":[1,2]} ', '{"a":[1,2]}'),
    ("null", "null"),
    ('{"a":1}{"b":2}', None),
    ('{"a":1} trailing', None),
    ('{"a":1},{"b":2}', None),
    ('{"a":1},0]', None),
    ('{"a":1},11]', None),
    ('{"a":1,"a":2}', '{"a":2}'),
    ('{"a":1}]', None),
    ('{"a":', None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", LINES)
def test_whole_text_must_be_one_value(spark, text, expected):
    rows = spark.createDataFrame([(text,)], "line string")
    assert J.with_parsed(rows, "line", "v").selectExpr("to_json(v) j").first().j == expected
