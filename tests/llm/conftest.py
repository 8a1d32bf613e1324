import pytest

from tonemill.plans.limits import BROADCAST_BYTES


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, set_limit):
    """Run a test twice: with the broadcast plans for small inputs, then with the shuffle plans for large ones."""
    if request.param == "shuffled":
        set_limit(BROADCAST_BYTES, 0)
        set_limit("spark.sql.autoBroadcastJoinThreshold", -1)
