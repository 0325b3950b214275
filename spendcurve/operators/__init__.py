"""DataFrame transformations.

The operators share the schemas below. ``by`` names the columns that identify a *segment*, such as
an advertiser or an uploaded file; with ``by=()`` the whole input is treated as one portfolio.

raw     campaign_date, channel_used, acquisition_cost and roi, as unparsed strings
facts   period, channel, cost, roi and revenue of each valid raw row
cells   n_facts, spend and revenue per segment, period and channel
models  coefs (a map keyed by channel), intercept, r2 and n_periods per segment, or a failure reason
plans   a model with a budget, its allocation across channels and the predicted revenue
"""
