"""tickstream: market price-bar analytics on Spark.

Decodes JSON open/high/low/close/volume bar messages from a broker or landed text
files and computes, per symbol, sliding-window moving averages, profit rankings (mean
close minus mean open) and traded-volume rankings, over stored history or live
streams, writing one text result file per window.

Packages: ``functions`` (column expressions: message decoding, time text, result
lines), ``operators`` (totals, means, rankings), ``sources`` (tables and
broker/file readers), ``plans`` (the jobs as DataFrame plans), ``streaming`` (the jobs
as Structured Streaming queries) and ``queries`` (ready-made queries over a table
folder).
"""
