"""Connected components over chains longer than any fixed number of rounds."""

from roadpulse.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, m) for i in range(130) for m in (i, i + 1)] + [(500, 900)], "node int, member int")
    found = {r["node"]: (r["component_id"], r["component_size"]) for r in connected_components(links, "node", "member").collect()}
    assert found.pop(500) == (500, 1)
    assert set(found.values()) == {(0, 130)}
