-- Status summary in its stated order.
SELECT * FROM ({{status_summary}}) t
