"""Reports and staged pipelines over the processed catalogue.

Each report is a function from the processed catalogue (plus parameters) to a
result DataFrame.  Most reports first collapse rows to a grain of their own
(a *price point* is a distinct market, model and dollar selling price), so
size variants and repeated rows do not inflate them.
"""
