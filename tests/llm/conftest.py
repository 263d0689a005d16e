import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made-up texts with what real corpora hold now and then: nothing, white space,
# repeats, characters beyond the basic plane, and one very long text.
ODD_TEXTS = [None, "", " \t\n", "Same text here", "same TEXT here", "same text here", "a" * 3000, "x y " * 4000,
             "É 😀 ﬁ b <|endoftext|> it's 12", "one two three four\none two three four\n\nfive"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, a repeated row, and columns named like results."""
    rows = [(i, text, None if i % 3 == 0 else f"s{i % 2}", "mine", True) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[3], (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digest string, kept boolean")
