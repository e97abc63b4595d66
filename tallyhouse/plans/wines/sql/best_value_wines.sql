WITH rated AS (SELECT * FROM winery_stored WHERE variety IS NOT NULL AND points IS NOT NULL AND price > 0)
SELECT id, variety, winery, points, price FROM rated AS wine
WHERE NOT EXISTS (
    SELECT 1 FROM rated AS other
    WHERE other.variety = wine.variety AND other.points >= wine.points AND other.price <= wine.price
        AND (other.points > wine.points OR other.price < wine.price)
)
