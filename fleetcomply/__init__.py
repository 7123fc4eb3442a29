"""fleetcomply: device compliance analytics on Spark.

Turns endpoint-inventory tables (users, devices and eight per-device child tables)
into one compliance record per employee device: six security signals, the installed
application list and the device identity, checked by four quality gates and
delivered to a compliance service. Every step is a DataFrame transformation, so the
job scales with the cluster.
"""

__version__ = "0.1.0"
