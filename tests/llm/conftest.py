import pytest

LETTERS = {"en": "the and ing tion", "de": "der und ung keit", "fr": "les eau oui ment"}


def invented(lang: str, n: int, words: int = 30) -> str:
    """Made-up prose for the tests: syllables of one language in an order that depends on ``n``."""
    parts = LETTERS[lang].split()
    return " ".join(parts[(n * 7 + i * i) % 4] + parts[(n + i * 3) % 4] for i in range(words)) + f" {parts[n % 4]}."


@pytest.fixture(scope="session")
def odd_rows():
    """NULL, empty, blank and letterless texts, a repeated row, and one long text (all made up for the tests)."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "1234 !!"), (5, invented("en", 5)), (5, invented("en", 5)),
            (6, "word " * 200_000), (None, invented("de", 1))]
