"""End-to-end jobs and reports, organized by domain: given names, food orders and service requests.

In each domain, ``queries`` runs every job and report on a data directory, writing to a
temporary workspace, and ``sql`` defines the expected results in DuckDB SQL.
"""
