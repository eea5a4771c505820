"""A PySpark data warehouse for an education nonprofit's students, donors and staff."""
