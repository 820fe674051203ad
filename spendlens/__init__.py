"""spendlens: spending analytics on Spark DataFrames.

Cleans raw transaction exports, classifies card-statement lines with ordered
merchant rules, summarises necessary versus avoidable spending, builds monthly
time series, flags unusual transactions and months, and forecasts next month's
spend with Spark MLlib.  Every operator is a ``DataFrame -> DataFrame``
function that works on many ledgers at once; nothing is collected to the
driver except rule tables, feature vocabularies and model parameters.
"""

__version__ = "0.1.0"
