"""tracktally: a Spark-native rail-locomotive emissions inventory.

Fuel reported per carrier is allocated over track links, counties and
yards, projected over the analysis years, multiplied by emission factors,
adjusted for control programmes, and shaped into reports, map layers,
regulatory submissions and data-quality audits. Every stage is a
DataFrame-to-DataFrame function that runs on a Spark cluster.
"""

__version__ = "0.1.0"
