from ordersmith.session import checkpoint_root


def test_checkpoint_root_stays_the_same(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)
