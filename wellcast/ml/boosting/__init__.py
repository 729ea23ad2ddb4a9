"""Gradient-boosted trees with multiclass support and native handling of missing values.

MLlib's boosting supports neither. The implementation follows Friedman (2001), with the second-order gain and
learned default direction for missing values from Chen and Guestrin (2016).
"""

__all__ = []
