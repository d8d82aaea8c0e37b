"""``DataFrame -> DataFrame`` transformations, from single formulas to complete indicators.

All are lazy, except for the filters that fetch their time bounds from another table.

Throughout, ``readings`` is telemetry and ``params`` holds one row of settings per building, both
with non-finite numbers already replaced by null, as returned by ``heatledger.sources.inputs``.
"""
