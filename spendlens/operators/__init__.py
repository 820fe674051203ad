"""DataFrame -> DataFrame operators.

* ``cleaning``: null tokens, date and amount parsing, text normalisation,
  validation, deduplication, the cleaning audit and quarantine list;
* ``enrich``: calendar features and spend-type back-fill;
* ``summaries``: filters, spending summaries, scores, statistics, top-k;
* ``monthly``: the monthly series, partial-month rule, outliers, lags,
  rolling means, trends and extremes;
* ``anomalies``: z-scores within (ledger, category);
* ``classify``: statement stacking and first-match merchant rules;
* ``features``: forecasting rows, time-ordered splits, correlations;
* ``forecast``: MLlib least squares and forest, metrics, persistence;
* ``report``: per-ledger report rows and text briefs.

Every aggregate takes ``by``, the ledger key list; ``by=()`` pools all
ledgers into one.
"""
