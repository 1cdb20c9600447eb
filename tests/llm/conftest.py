import pytest

#: Documents made up for the tests: copies, near copies, odd white space, empty and missing texts.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    BASE,
    BASE.upper(),
    BASE + " more",
    BASE.replace("word30 ", "other "),
    BASE.replace("word5 ", "x ").replace("word25 ", "y ").replace("word45 ", "z "),
    "one two",
    "One\ttwo ",
    "two one",
    "single",
    "",
    None,
    " \n\t ",
    "a b c d\n Shared line \nend",
    "shared LINE",
    "x\nshared line\n\nSHARED LINE\t\ny",
    "Ünïcode 'tis don't 12'3 <|endoftext|> ١٢ 日本\r\nline",
    "tail\n",
    "\n\n",
    "long " * 30_000,
    "!!! ??? --- 'll's",
]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    return [(7 * i + 3, text) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Two columns that matter and two whose names clash with those of results."""
    rows = [(i, text, "x", None) for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_lines int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def real_texts(spark, small_tables) -> list[tuple[int, str | None]]:
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()]
