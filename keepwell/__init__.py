"""keepwell: deposit-retention analytics on Spark.

Builds a per-holder retention table (features, status, warning signals, risk
level, exit reason) from a bank's raw extracts and answers the retention
team's reports, drills, call lists and ad-hoc questions as DataFrame queries.
See the README for the query catalog and how to run the jobs.
"""
