SELECT count(*) AS input_lines, count(*) FILTER (WHERE in_sales) AS sales_rows, count(*) FILTER (WHERE in_fees) AS fee_rows,
  count(*) FILTER (WHERE in_adjustments) AS adjustment_rows,
  count(*) FILTER (WHERE in_sales AND in_adjustments) AS sales_and_adjustments,
  count(*) FILTER (WHERE in_fees AND in_adjustments) AS fees_and_adjustments,
  count(*) FILTER (WHERE NOT (in_sales OR in_fees OR in_adjustments)) AS unrouted,
  count(*) FILTER (WHERE in_sales) + count(*) FILTER (WHERE in_fees) + count(*) FILTER (WHERE in_adjustments)
    = count(*) - count(*) FILTER (WHERE NOT (in_sales OR in_fees OR in_adjustments))
      + count(*) FILTER (WHERE in_sales AND in_adjustments) + count(*) FILTER (WHERE in_fees AND in_adjustments) AS balanced
FROM routed
