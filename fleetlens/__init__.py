"""fleetlens: patch-compliance analytics for managed device fleets on Spark.

Reads a fleet's inventory (devices, updates, deployments and their states)
and answers: is each device compliant and how stale is it, what share of the
fleet passes each health indicator, which security updates are needed but
never deployed, which devices fail to scan or install and why, and what is
the state of one device or several side by side.
"""

from fleetlens.policy import Policy
from fleetlens.sources.inventory import Fleet, load_fleet

__all__ = ["Fleet", "Policy", "load_fleet"]
