"""Generic DataFrame-to-DataFrame operators that do not depend on any specific table.

Column names that start with an underscore are reserved for the operators' temporary columns.
"""
