"""Pack-job, environment and archive-record operators against DuckDB SQL and hand-made rows."""

from __future__ import annotations

import pytest


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("value,expected", [
    ("%JAVA_HOME%\\bin;%PWD%", "$JAVA_HOME/bin:$PWD"),
    ("%A%%B%", "$A$B"),
    ("%A%B", "$AB"),
    ("a%b%c%d", "a$bc$d"),
    ("100%", "100$"),
    ("%%", "$"),
    ("C:\\x", "C:/x"),
    ("", ""),
    (None, None),
    ("/usr/bin:$HOME", "/usr/bin:$HOME"),
    ("  %PAD%  ", "  $PAD  "),
])
def test_posix_rewrite_examples(spark, value, expected):
    from packrat.functions import posix_path
    row = spark.createDataFrame([(value,)], "v string").select(posix_path("v").alias("p")).first()
    assert row.p == expected


def _brute_posix(s):
    if s is None:
        return None
    out, odd = [], True
    for ch in s:
        if ch == "%":
            if odd:
                out.append("$")
            odd = not odd
        elif ch == ";":
            out.append(":")
        elif ch == "\\":
            out.append("/")
        else:
            out.append(ch)
    return "".join(out)


def test_posix_rewrite_matches_character_rule(spark):
    import itertools
    alphabet = ["%", ";", "\\", "a", "$", "\n"]
    values = ["".join(p) for n in range(5) for p in itertools.product(alphabet, repeat=n)]
    from packrat.functions import posix_path
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", posix_path("v").alias("p"))
    for r in df.collect():
        assert r.p == _brute_posix(r.v), r.v


GENERIC = ["-D", "-conf", "-fs", "-jt", "-files", "-libjars", "-archives", "-tokenCacheFile"]


def _brute_rest(args):
    i = 0
    while i < len(args):
        a = args[i]
        if a in GENERIC:
            i += 2
        elif a is not None and a.startswith("-D") and len(a) > 2:
            i += 1
        else:
            break
    return args[i:] if i < len(args) else []
