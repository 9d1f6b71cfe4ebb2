-- Retention table R at the as-of moment 2026-01-01 00:00:00, in DuckDB SQL over the raw
-- tables registered as views under their own names.  Written independently of the Spark
-- plan (low-balance days by expanding every account-day) and used by the tests as its check.
WITH
params AS (SELECT TIMESTAMP '2026-01-01 00:00:00' AS a, DATE '2026-01-01' AS d0),
v AS (
    SELECT DISTINCT t.txn_id, t.account_id, t.holder_id, t.posted_at, t.direction, t.txn_code,
           t.channel, t.initiated_by, t.amount,
           date_diff('day', CAST(t.posted_at AS DATE), p.d0) AS ago
    FROM account_txns t, params p
    WHERE t.amount IS NOT NULL AND t.posted_at < p.a
),
act AS (
    SELECT holder_id,
           min(ago) FILTER (WHERE initiated_by = 'CUSTOMER') AS days_since_txn,
           count(*) FILTER (WHERE initiated_by = 'CUSTOMER' AND ago <= 91) AS num_txn_3m,
           count(*) FILTER (WHERE initiated_by = 'CUSTOMER' AND ago <= 182) AS num_txn_6m,
           count(*) FILTER (WHERE initiated_by = 'CUSTOMER' AND ago <= 365) AS num_txn_12m,
           min(ago) FILTER (WHERE channel = 'BRANCH') AS last_branch_visit_days,
           sum(amount) FILTER (WHERE direction = 'CR' AND ago <= 365) AS cr,
           sum(amount) FILTER (WHERE direction = 'DR' AND ago <= 365) AS dr,
           bool_or(txn_code = 'SALARY' AND direction = 'CR' AND ago BETWEEN 91 AND 365) AS sal_before,
           bool_or(txn_code = 'SALARY' AND direction = 'CR' AND ago <= 90) AS sal_recent
    FROM v GROUP BY holder_id
),
daily_net AS (
    SELECT account_id, CAST(posted_at AS DATE) AS pd,
           sum(CASE WHEN direction = 'CR' THEN amount ELSE -amount END) AS net
    FROM (SELECT DISTINCT t.txn_id, t.account_id, t.posted_at, t.direction, t.amount
          FROM account_txns t JOIN deposit_accounts d ON d.account_id = t.account_id
          WHERE t.amount IS NOT NULL AND t.posted_at <= d.extracted_at) s
    GROUP BY 1, 2
),
held AS (SELECT * FROM deposit_accounts),
acc AS (
    SELECT d.*, (d.opened_at <= p.a AND (d.closed_at IS NULL OR d.closed_at > p.a)) AS is_open
    FROM held d, params p
),
prim AS (
    SELECT holder_id, account_type,
           row_number() OVER (PARTITION BY holder_id
                              ORDER BY is_open DESC,
                                       CASE WHEN is_open THEN ledger_balance END DESC NULLS LAST,
                                       CASE WHEN NOT is_open THEN closed_at END DESC NULLS LAST,
                                       account_id) AS rn
    FROM acc
),
dep AS (
    SELECT a.holder_id,
           sum(ledger_balance) FILTER (WHERE is_open) AS bal,
           count(*) FILTER (WHERE is_open) AS n_open,
           count(*) AS n_all,
           bool_or(is_open AND account_type IN ('FD', 'RD')
                   AND maturity_date BETWEEN p.d0 AND p.d0 + 30) AS maturing,
           max(closed_at) AS last_closed
    FROM acc a, params p GROUP BY a.holder_id
),
days AS (
    SELECT CAST(x AS DATE) AS d
    FROM params p, range(p.d0 - 365, p.d0, INTERVAL 1 DAY) r(x)
),
acct_days AS (
    SELECT a.account_id, a.holder_id, a.min_balance, a.ledger_balance, days.d
    FROM deposit_accounts a, days
    WHERE CAST(a.opened_at AS DATE) <= days.d
      AND (a.closed_at IS NULL OR CAST(a.closed_at AS DATE) > days.d)
),
day_bal AS (
    SELECT ad.account_id, ad.holder_id, ad.d, ad.min_balance,
           ad.ledger_balance - coalesce(sum(n.net), 0) AS eod
    FROM acct_days ad LEFT JOIN daily_net n ON n.account_id = ad.account_id AND n.pd > ad.d
    GROUP BY ad.account_id, ad.holder_id, ad.d, ad.min_balance, ad.ledger_balance
),
low_acct AS (
    SELECT a.account_id, a.holder_id,
           (SELECT count(*) FROM day_bal b WHERE b.account_id = a.account_id AND b.eod < b.min_balance) AS low_days
    FROM deposit_accounts a
),
low AS (SELECT holder_id, max(low_days) AS low_balance_days FROM low_acct GROUP BY holder_id),
prod AS (
    SELECT h.holder_id,
           sum(coalesce(outstanding, 0)) FILTER (WHERE starts_with(product, 'LOAN_')) AS loan,
           bool_or(starts_with(product, 'INVESTMENT_')) AS inv,
           bool_or(product = 'CREDIT_CARD') AS card
    FROM holdings h, params p
    WHERE h.opened_at <= p.a AND (h.closed_at IS NULL OR h.closed_at > p.a)
    GROUP BY h.holder_id
),
lg AS (
    SELECT l.holder_id, min(date_diff('day', CAST(l.login_at AS DATE), p.d0)) AS days_since_login
    FROM logins l, params p WHERE l.outcome = 'SUCCESS' AND l.login_at < p.a GROUP BY l.holder_id
),
nps AS (
    SELECT holder_id, score FROM (
        SELECT s.holder_id, s.score,
               row_number() OVER (PARTITION BY s.holder_id ORDER BY s.answered_at DESC, s.response_id DESC) AS rn
        FROM surveys s, params p WHERE s.score IS NOT NULL AND s.answered_at < p.a) q
    WHERE rn = 1
),
cmp AS (
    SELECT c.holder_id, count(*) AS n
    FROM complaints c, params p
    WHERE c.opened_at <= p.a AND (c.resolved_at IS NULL OR c.resolved_at > p.a)
    GROUP BY c.holder_id
),
feat AS (
    SELECT h.holder_id,
           h.customer_ref AS customer_id,
           CAST(year(p.d0) - year(h.birth_date)
                - CASE WHEN month(h.birth_date) > month(p.d0)
                         OR (month(h.birth_date) = month(p.d0) AND day(h.birth_date) > day(p.d0))
                       THEN 1 ELSE 0 END AS BIGINT) AS age,
           CASE WHEN lower(trim(h.gender)) IN ('m', 'male') THEN 'Male'
                WHEN lower(trim(h.gender)) IN ('f', 'female') THEN 'Female' END AS gender,
           CAST(year(p.d0) - year(CAST(h.joined_at AS DATE))
                - CASE WHEN month(h.joined_at) > month(p.d0)
                         OR (month(h.joined_at) = month(p.d0) AND day(h.joined_at) > day(p.d0))
                       THEN 1 ELSE 0 END AS BIGINT) AS tenure_years,
           CASE lower(trim(h.segment)) WHEN 'retail' THEN 'Retail' WHEN 'sme' THEN 'SME'
                WHEN 'hni' THEN 'HNI' END AS segment,
           b.branch_name AS branch,
           pr.account_type,
           CAST(coalesce(dep.bal, 0) AS DOUBLE) AS balance,
           CAST(coalesce(dep.n_open, 0) AS BIGINT) AS num_accounts,
           CAST(coalesce(prod.loan, 0) AS DOUBLE) AS loan_outstanding,
           CAST(coalesce(prod.loan, 0) > 0 AS BIGINT) AS has_loan,
           CAST(coalesce(prod.inv, false) AS BIGINT) AS has_investment,
           CAST(coalesce(prod.card, false) AS BIGINT) AS has_credit_card,
           CAST((CAST(coalesce(act.cr, 0) * 100 AS HUGEINT) + 6) // 12 AS DOUBLE) / 100 AS avg_monthly_credits,
           CAST((CAST(coalesce(act.dr, 0) * 100 AS HUGEINT) + 6) // 12 AS DOUBLE) / 100 AS avg_monthly_debits,
           CAST(coalesce(act.num_txn_3m, 0) AS BIGINT) AS num_txn_3m,
           CAST(coalesce(act.num_txn_6m, 0) AS BIGINT) AS num_txn_6m,
           CAST(coalesce(act.num_txn_12m, 0) AS BIGINT) AS num_txn_12m,
           CAST(coalesce(act.days_since_txn, 9999) AS BIGINT) AS days_since_txn,
           CAST(coalesce(lg.days_since_login, 9999) AS BIGINT) AS days_since_login,
           CAST(coalesce(low.low_balance_days, 0) AS BIGINT) AS low_balance_days,
           CAST(nps.score AS BIGINT) AS nps_score,
           CAST(coalesce(cmp.n, 0) AS BIGINT) AS complaint_count,
           CAST(coalesce(act.last_branch_visit_days, 9999) AS BIGINT) AS last_branch_visit_days,
           CAST(coalesce(pr.account_type IN ('Savings', 'Current'), false) AND coalesce(act.sal_before, false)
                AND NOT coalesce(act.sal_recent, false) AS BIGINT) AS salary_diverted,
           CAST(coalesce(dep.n_all, 0) > 0 AND coalesce(dep.n_open, 0) = 0 AS BIGINT) AS account_closed,
           CAST(coalesce(pr.account_type IN ('FD', 'RD'), false) AND coalesce(dep.maturing, false) AS BIGINT) AS fd_maturing,
           dep.last_closed,
           p.d0
    FROM holders h
    CROSS JOIN params p
    LEFT JOIN branches b ON b.branch_id = h.home_branch_id
    LEFT JOIN prim pr ON pr.holder_id = h.holder_id AND pr.rn = 1
    LEFT JOIN dep ON dep.holder_id = h.holder_id
    LEFT JOIN prod ON prod.holder_id = h.holder_id
    LEFT JOIN act ON act.holder_id = h.holder_id
    LEFT JOIN lg ON lg.holder_id = h.holder_id
    LEFT JOIN low ON low.holder_id = h.holder_id
    LEFT JOIN nps ON nps.holder_id = h.holder_id
    LEFT JOIN cmp ON cmp.holder_id = h.holder_id
),
feat2 AS (
    SELECT *,
           CAST(1 + has_loan + has_investment + has_credit_card AS BIGINT) AS num_products,
           CAST(coalesce(digital_flag, 0) AS BIGINT) AS digital_banking_active,
           (account_closed = 1 OR days_since_txn >= 366) AS churned,
           CAST(coalesce(salary_diverted, 0) AS BIGINT) AS sig_salary_diverted,
           CAST(days_since_txn >= 90 AS BIGINT) AS sig_txn_inactive,
           CAST(low_balance_days >= 30 AS BIGINT) AS sig_low_balance,
           CAST(complaint_count >= 2 AS BIGINT) AS sig_complaints,
           CAST(days_since_login >= 60 AS BIGINT) AS sig_digital_inactive,
           CAST(coalesce(fd_maturing, 0) AS BIGINT) AS sig_fd_maturing,
           CAST(coalesce(nps_score <= 30, false) AS BIGINT) AS sig_low_nps
    FROM (SELECT *, CAST(days_since_login < 60 AS BIGINT) AS digital_flag FROM feat) f
),
ruled AS (
    SELECT *,
           CASE WHEN churned THEN 'Churned' WHEN days_since_txn >= 180 THEN 'Inactive' ELSE 'Active' END
               AS customer_status,
           CAST(sig_salary_diverted + sig_txn_inactive + sig_low_balance + sig_complaints
                + sig_digital_inactive + sig_fd_maturing + sig_low_nps AS BIGINT) AS risk_signal_count
    FROM feat2
),
customers AS (
    SELECT holder_id, customer_id, age, gender, tenure_years, segment, branch, account_type, balance,
           num_accounts, num_products, has_loan, loan_outstanding, has_investment, has_credit_card,
           avg_monthly_credits, avg_monthly_debits, num_txn_3m, num_txn_6m, num_txn_12m, days_since_txn,
           days_since_login, low_balance_days, nps_score, complaint_count, digital_banking_active,
           last_branch_visit_days, salary_diverted, account_closed, customer_status,
           CASE WHEN churned THEN 'Churned'
                WHEN sig_salary_diverted = 1 OR risk_signal_count >= 3 THEN 'High'
                WHEN risk_signal_count = 2 THEN 'Medium'
                WHEN risk_signal_count = 1 THEN 'Low' ELSE 'Safe' END AS risk_level,
           risk_signal_count, sig_salary_diverted, sig_txn_inactive, sig_low_balance, sig_complaints,
           sig_digital_inactive, sig_fd_maturing, sig_low_nps,
           CAST(CASE WHEN customer_status = 'Churned' THEN greatest(1, 52 - floor(date_diff('day',
                    CASE WHEN account_closed = 1 THEN CAST(last_closed AS DATE)
                         WHEN days_since_txn < 9999 THEN d0 - CAST(days_since_txn AS INTEGER) + 366
                         ELSE d0 END, d0) / 7.0)) ELSE 0 END AS BIGINT) AS exit_week,
           CASE WHEN NOT churned THEN 'None'
                WHEN account_closed = 1 THEN 'Account Closure'
                WHEN salary_diverted = 1 THEN 'Salary Diversion'
                WHEN days_since_txn >= 366 THEN 'Extended Inactivity'
                WHEN sig_low_balance = 1 THEN 'Balance Dormancy'
                ELSE 'Transaction Inactivity' END AS exit_type,
           CAST(churned AS BIGINT) AS attrition_flag,
           fd_maturing
    FROM ruled
)
