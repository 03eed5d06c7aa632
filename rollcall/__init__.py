"""rollcall: school-roster conversion on Spark.

Reads student-information-system extracts (landing tables or raw delimited
files) of many districts and builds the Students, Staff, Family, Classes and
Enrollments tables each district's profile asks for.
"""

__version__ = "0.1.0"
