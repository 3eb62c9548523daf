"""Models trained on the sales history.

Each predictive model takes a ``cutoff``, trains only on sales before it, and returns actuals
alongside its predictions. Use a past cutoff for a backtest, or today's date for a live forecast.
"""
