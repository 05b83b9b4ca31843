"""Forecast scoreless first innings on Apache Spark.

A "goose egg" is a zero on the scoreboard. This package builds a game history from raw scoreboards,
game pages and starter grids, predicts which first innings will be scoreless, and reports on
prediction accuracy.
"""
