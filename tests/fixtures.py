"""Small raw flight rows built in the tests, with hand-worked expected results.

The rows are made up for the tests. Defaults: date 2024-01-01, both status
flags 0, the other measures 10.0, no cancellation code, dropped clock and
calendar columns 1; airport AAA is in "AAA City, ST" in state "AAA State".
"""

from __future__ import annotations

# (carrier, flight number, origin, dest, dep_delay, overrides)
GOLDEN = [
    ("C1", "101.0", "AAA", "BBB", "10.0", {}),
    ("C1", "102.0", "AAA", "CCC", "-4.0", {"arr_delay": "-9.0"}),
    ("C2", "201.0", "AAA", "HHH", "3.0", {}),
    ("C1", "103.0", "BBB", "AAA", "0.0", {"taxi_in": "0.0"}),
    ("C2", "202.0", "BBB", "AAA", "-5.9", {}),
    ("C2", "203.0", "CCC", "AAA", "20.0", {"distance": "99.9"}),
    ("C3", "301.0", "CCC", "BBB", "0.9", {}),
    ("C3", "302.0", "DDD", "AAA", "7.0", {}),
    ("C1", "104.0", "EEE", "DDD", "1.0", {}),
    ("C4", "401.0", "FFF", "EEE", "90.0", {}),
    ("C1", "101.0", "AAA", "BBB", "10.4", {"dep_time": "2"}),
    ("C1", "105.0", "XXX", "AAA", None, {"cancelled": "1"}),
    ("C2", "204.0", "AAA", "XXX", "5.0", {"diverted": "1"}),
    ("C1", None, "AAA", "BBB", "2.0", {}),
    ("C2", "205.0", "BBB", "CCC", "2.0", {"weather_delay": None}),
    ("C3", "303.0", "ZZZ", "AAA", "4.0", {"crs_elapsed_time": "-1.0"}),
]
