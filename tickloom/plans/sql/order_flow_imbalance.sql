-- uses: shared/quotes
SELECT q.symbol, date_trunc('minute', q.transactiontime) AS minute_start, count(*) AS updates,
    sum(
        if(q.bestbidprice >= p.bestbidprice, q.bestbidqty::DOUBLE, 0)
        + if(q.bestaskprice >= p.bestaskprice, p.bestaskqty::DOUBLE, 0)
    ) AS buy_flow,
    sum(
        if(q.bestbidprice <= p.bestbidprice, p.bestbidqty::DOUBLE, 0)
        + if(q.bestaskprice <= p.bestaskprice, q.bestaskqty::DOUBLE, 0)
    ) AS sell_flow,
    buy_flow - sell_flow AS imbalance
FROM quotes q
JOIN quotes p ON p.symbol = q.symbol AND p.seq = q.seq - 1
GROUP BY q.symbol, minute_start
