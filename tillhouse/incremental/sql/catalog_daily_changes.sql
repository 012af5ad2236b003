WITH steps AS (
    SELECT run_date AS newer, lag(run_date) OVER (ORDER BY run_date) AS older
    FROM (SELECT DISTINCT run_date FROM daily_catalogues)
    QUALIFY older IS NOT NULL
), o AS (SELECT * FROM steps JOIN daily_catalogues ON run_date = older),
n AS (SELECT * FROM steps JOIN daily_catalogues ON run_date = newer)
SELECT newer AS run_date, product_id,
       CASE WHEN o.older IS NULL THEN 'added' WHEN n.older IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           if(o.category IS DISTINCT FROM n.category, 'category', NULL),
           if(o.description IS DISTINCT FROM n.description, 'description', NULL),
           if(o.image_url IS DISTINCT FROM n.image_url, 'image_url', NULL),
           if(o.price IS DISTINCT FROM n.price, 'price', NULL),
           if(o.title IS DISTINCT FROM n.title, 'title', NULL)) END AS changed_fields,
       o.price AS old_price, n.price AS new_price
FROM o FULL JOIN n USING (newer, product_id)
WHERE changed_fields IS DISTINCT FROM ''
