"""chargewell: a Spark warehouse for electric-vehicle charging data.

The library turns landed charge-point status polls and related open data
(EVSE master feed, station positions, postal directory, vehicle fleet, road
traffic counts and the power plant register) into a validated warehouse, and
computes occupancy, energy use, renewable shares and charger coverage along
roads as Spark DataFrames.

Every public function takes and returns ``DataFrame`` objects; ``chargewell.jobs``
wires them to a folder of lake tables.
"""

__version__ = "0.1.0"
