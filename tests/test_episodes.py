"""Episode returns with repeated deliveries, rows after the end and cut-off episodes."""

from cairn.operators import episodes

SCHEMA = "policy string, episode_id bigint, step int, reward double, done boolean, truncated boolean"


def test_returns(spark):
    # step logs made up for the test
    rows = [
        ("random", 1, 0, 1.0, False, False), ("random", 1, 1, 2.0, True, False),
        ("random", 1, 1, 2.0, True, False),  # delivered twice
        ("random", 1, 2, 100.0, False, False),  # logged after the end
        ("dqn", 2, 0, -1.0, False, False), ("dqn", 2, 1, -1.0, False, False),  # never ends
        ("dqn", 3, 0, 0.5, False, True), ("dqn", 3, 1, 9.0, True, False),
        ("dqn", 4, 0, 1.0, False, False), ("dqn", 4, 5, 1.0, False, False),  # steps beyond the cap
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r["episode_id"]: r for r in episodes.episode_returns(df, step_cap=3, with_truncated=True).collect()}
    assert (out[1]["n_steps"], out[1]["return"], out[1]["complete"], out[1]["truncated"]) == (2, 3.0, True, False)
    assert (out[2]["n_steps"], out[2]["return"], out[2]["complete"]) == (2, -2.0, False)
    assert (out[3]["n_steps"], out[3]["return"], out[3]["truncated"]) == (1, 0.5, True)
    assert (out[4]["n_steps"], out[4]["return"]) == (1, 1.0)
    stats = {r["policy"]: r for r in episodes.return_stats(episodes.episode_returns(df, 3)).collect()}
    assert stats["random"]["vs_baseline"] == 0.0
    assert abs(stats["dqn"]["mean_return"] - (-2.0 + 0.5 + 1.0) / 3) < 1e-12


def test_histogram_keeps_empty_bins(spark):
    df = spark.createDataFrame([("p", 1, 0, -1.0, 0), ("p", 2, 0, 1.75, 0), ("p", 3, 0, 5.0, 0)],
                               "policy string, episode_id bigint, n_steps int, return double, complete int")
    h = {r["bin"]: r["n_episodes"] for r in episodes.return_histogram(df, [-1.5, -0.5, 0.5, 1.25, 1.75]).collect()}
    assert h == {0: 1, 1: 0, 2: 0, 3: 1}
