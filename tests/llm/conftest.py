import pytest

# Documents with odd rows, made up for the tests: null and empty texts, no letters, a repeated row, a null id.
ODD = [(1, None, None, None, 5), (2, "", "en", "a", 5), (3, " \n\t ", "en", "a", 5), (4, "12 34", None, "a", 5),
       (5, "one two", "en", None, 5), (5, "one two", "en", None, 5), (None, "no id here", "en", "b", 5)]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table, with an extra column whose name an operator also gives."""
    def make(rows, extra="score"):
        return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, `{extra}` long")
    return make


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)
