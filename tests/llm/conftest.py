import pytest

# Made up for the tests: ordinary words, and rows that jobs often trip over.
WORDS = "river stone market window garden letter winter bridge copper orchard singer velvet harbour candle meadow".split()


@pytest.fixture(scope="session")
def prose():
    """A text of n words that depends on its number alone."""
    import random

    def make(number: int, n: int = 60) -> str:
        rng = random.Random(number)
        return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er"]) + str(rng.randint(0, 99)) for _ in range(n))
    return make
