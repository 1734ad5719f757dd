"""Machine learning models trained on warehouse data.

By default the predictive jobs run as backtests: they train on the rows up to a cutoff and return
predictions for the holdout period alongside the actuals. With ``backtest=False`` they train on
all the data and forecast beyond the latest order.
"""
