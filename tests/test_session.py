import os

from caresift.session import checkpoint_dir, stored, stored_alone


def test_only_the_result_of_several_steps_stays(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    tables = lambda: {name for name in os.listdir(folder) if name.startswith("stored-")}
    mine = stored(spark.range(3))
    before = tables()

    def steps():
        inner = stored_alone(lambda: stored(stored(spark.range(10)).filter("id > 2")).filter("id > 4"))
        return stored(inner.unionByName(mine)).filter("id <> 7")

    result = stored_alone(steps)
    assert len(tables() - before) == 1 and before <= tables()
    assert sorted(r.id for r in result.collect()) == [0, 1, 2, 5, 6, 8, 9] and mine.count() == 3
