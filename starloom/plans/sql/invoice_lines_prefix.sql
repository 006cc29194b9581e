-- Cleaned and routed invoice lines, written for DuckDB over a view named invoice_lines.
-- Null tokens: empty, NA, N/A, NULL, null, nan, NaN, None, n/a, #N/A, <NA>.
-- Stripping removes Unicode white space and U+001C..U+001F at both ends.
WITH tokens AS (
  SELECT src_order, src_file,
    CASE WHEN InvoiceNo = '' OR InvoiceNo IN ('NA','N/A','NULL','null','nan','NaN','None','n/a','#N/A','<NA>') THEN NULL ELSE InvoiceNo END AS InvoiceNo,
    CASE WHEN StockCode = '' OR StockCode IN ('NA','N/A','NULL','null','nan','NaN','None','n/a','#N/A','<NA>') THEN NULL ELSE StockCode END AS StockCode,
    CASE WHEN Description = '' OR Description IN ('NA','N/A','NULL','null','nan','NaN','None','n/a','#N/A','<NA>') THEN NULL ELSE Description END AS Description,
    CASE WHEN Quantity = '' OR Quantity IN ('NA','N/A','NULL','null','nan','NaN','None','n/a','#N/A','<NA>') THEN NULL ELSE Quantity END AS Quantity,
    CASE WHEN InvoiceDate = '' OR InvoiceDate IN ('NA','N/A','NULL','null','nan','NaN','None','n/a','#N/A','<NA>') THEN NULL ELSE InvoiceDate END AS InvoiceDate,
    CASE WHEN UnitPrice = '' OR UnitPrice IN ('NA','N/A','NULL','null','nan','NaN','None','n/a','#N/A','<NA>') THEN NULL ELSE UnitPrice END AS UnitPrice,
    CASE WHEN CustomerID = '' OR CustomerID IN ('NA','N/A','NULL','null','nan','NaN','None','n/a','#N/A','<NA>') THEN NULL ELSE CustomerID END AS CustomerID,
    CASE WHEN Country = '' OR Country IN ('NA','N/A','NULL','null','nan','NaN','None','n/a','#N/A','<NA>') THEN NULL ELSE Country END AS Country
  FROM invoice_lines
),
stripped AS (
  SELECT src_order, src_file, InvoiceNo,
    regexp_replace(StockCode, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS code,
    regexp_replace(Description, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS descr,
    regexp_replace(InvoiceDate, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS d,
    regexp_replace(Country, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS ctry,
    Quantity, UnitPrice, CustomerID, StockCode, Description, Country
  FROM tokens
),
clean AS (
  SELECT src_order, src_file, InvoiceNo AS invoice_no,
    CASE WHEN StockCode IS NULL THEN 'nan' ELSE code END AS stock_code,
    CASE WHEN Description IS NULL THEN 'UNKNOWN' ELSE upper(descr) END AS description,
    TRY_CAST(Quantity AS INTEGER) AS quantity,
    CASE
      WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?') THEN coalesce(
        try_strptime(d, '%m/%d/%Y %H:%M:%S'), try_strptime(d, '%m/%d/%Y %H:%M'), try_strptime(d, '%d/%m/%Y %H:%M'))
      WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
    END AS invoice_ts,
    TRY_CAST(UnitPrice AS DECIMAL(18,6)) AS unit_price,
    CASE WHEN CustomerID IS NULL THEN '-1'
         ELSE CAST(CAST(trunc(TRY_CAST(CustomerID AS DECIMAL(38,10))) AS BIGINT) AS VARCHAR) END AS customer_id,
    CASE WHEN Country IS NULL THEN 'nan' ELSE ctry END AS country
  FROM stripped
),
routed AS (
  SELECT *, CAST(quantity AS DECIMAL(10,0)) * unit_price AS total_amount,
    coalesce(unit_price > 0 AND stock_code NOT IN ('POST','DOT','C2','D','M','m','BANK CHARGES','AMAZONFEE','CRUK','S'), false) AS in_sales,
    stock_code IN ('POST','DOT','C2','D','M','m','BANK CHARGES','AMAZONFEE','CRUK','S') AS in_fees,
    coalesce(unit_price = 0, false) OR stock_code = 'B' AS in_adjustments
  FROM clean
),
sales AS (
  SELECT src_order, invoice_no, customer_id, stock_code, country AS country_name, invoice_ts,
    CAST(invoice_ts AS DATE) AS date, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
    CAST(isodow(invoice_ts) AS INTEGER) AS day_of_week, CAST(hour(invoice_ts) AS INTEGER) AS hour, quantity,
    CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
    coalesce(starts_with(invoice_no, 'C'), false) AS is_cancelled
  FROM routed WHERE in_sales
),
fees AS (
  SELECT src_order, invoice_no, customer_id, stock_code, country AS country_name, invoice_ts,
    CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
    CASE WHEN stock_code = 'D' AND quantity > 0 THEN -quantity ELSE quantity END AS quantity,
    CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
    CAST(CAST(CASE WHEN stock_code = 'D' AND quantity > 0 THEN -quantity ELSE quantity END AS DECIMAL(10,0)) * unit_price
         AS DECIMAL(12,2)) AS total_amount,
    CASE WHEN stock_code IN ('POST','DOT','C2') THEN 'Shipping' WHEN stock_code = 'D' THEN 'Discount'
         WHEN stock_code = 'S' THEN 'Sample' ELSE 'Financial Fee' END AS fee_type
  FROM routed WHERE in_fees
),
adjustments AS (
  SELECT src_order, invoice_no, stock_code, invoice_ts,
    CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month, quantity,
    CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
    CASE WHEN stock_code = 'B' THEN 'Bad Debt Write-off' WHEN contains(description, 'DAMAGE') THEN 'Damaged'
         WHEN contains(description, 'LOST') THEN 'Lost' WHEN contains(description, 'FOUND') THEN 'Found'
         WHEN contains(description, 'DESTROYED') THEN 'Destroyed' WHEN contains(description, 'CHECK') THEN 'Stock Check'
         ELSE 'Warehouse Adjustment' END AS adjustment_type
  FROM routed WHERE in_adjustments
)
