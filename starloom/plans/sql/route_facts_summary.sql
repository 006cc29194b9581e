SELECT src_order, in_sales, in_fees, in_adjustments, NOT (in_sales OR in_fees OR in_adjustments) AS in_none FROM routed
