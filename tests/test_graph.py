from newsarc.operators.graph import connected_components


def test_long_chain_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5, 5), (None, 3), (2, 1)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {**{i: 1 for i in range(1, 301)}, **{1000 + i: 1000 for i in range(50)}}
    assert len(rows) == 350


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
