"""Small document tables that the text operators are tested on."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, size string, key int"


@pytest.fixture(scope="session")
def word():
    """Made-up words that rarely repeat."""
    rng = random.Random(7)
    return lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9)))


@pytest.fixture(scope="session")
def corpus(spark, word):
    """Texts of several lengths with copies, nulls, blank texts, repeated rows and clashing extra columns."""
    def prose(n):
        return "\n".join(" ".join(word() for _ in range(min(20, n - i))) for i in range(0, n, 20))

    base = [prose(n) for n in (5, 60, 200, 400, 400, 900, 12000)]
    near = base[3].replace(base[3].split()[30], "changed")
    texts = [*base, base[2], near, None, "", " \n\t ", "one", base[5][:2000] + "\n" + prose(50), "Ünïcode ß " * 30]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "x", i) for i, t in enumerate(texts)]
    rows.append(rows[1])  # a repeated row
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
