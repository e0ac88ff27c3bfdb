import pytest

#: Texts that trip up text code: null, empty, blanks, no words, other scripts, one very long word.
ODD_TEXTS = [
    None, "", " ", "\n\n", "...", "one", "Straße ÀÉÎ, İstanbul ΣΑΣ.", "日本語 のテキスト", "á ë x y z",
    "It's I'm can't 'S x's", "<|endoftext|> A<|startoftext|>b", "x" * 5000, "word " * 3000, "tab\tand\rreturn\x1cend\x85",
    "\U0001f600 smile \U0001f600", "12.5 3,000 ,,. ..,",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with odd texts, a repeated row, null columns, and extra columns named like those of results."""
    rows = [(i, t, None if i % 3 else "en", f"s{i % 2}", "extra") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string")
