"""Monthly demand forecasting: dataset, features, models and evaluation.

The history covers three calendar years from ``first_year``. Models are trained on the first two,
evaluated on the third, and used to forecast the fourth.
"""
