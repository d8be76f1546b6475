"""faunaflow: load biodiversity field observations with Spark.

Flat staging tables of casual sightings and of butterfly transect surveys are
checked against declared rules and controlled vocabularies, their gaps are
filled (names, observers, geometries, altitudes), and they are turned into
linked target tables (survey events, occurrences and countings; site groups,
sites, visits and observations) with consecutive ids written back to the
staging rows.  Every step is a DataFrame transformation, so Catalyst plans it
and the cluster runs it.
"""

__version__ = "0.1.0"
